"""Web archives: pages written as WARC records, and records read back as whole captures.

Each capture is three records: the request, the response, and metadata. The first and last
name the response in WARC-Concurrent-To. A page whose payload was stored before is a revisit:
it keeps the response's HTTP headers and names the record that has the payload.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records in one archive file at most, so that a reader can hold a file in memory.
FILE_RECORDS = 6000
#: Smaller payloads are always stored in full.
LEAST_REVISIT = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_RECORDS = "kind string, record_id string, concurrent_to string, refers_to string, digest string, payload_bytes long, fields map<string,string>, payload binary"


def _record_id(page_id: Column, digest: Column) -> Column:
    """A record's id, as a UUID from its page and payload, so that others can name it."""
    code = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.regexp_replace(code, r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def _record(kind: str, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    lines = [F.lit(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nContent-Type: {content_type}\r\n")]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write page_id, url and html as gzipped WARC files to a new folder.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of at
    least LEAST_REVISIT bytes, the one with the smallest page_id is stored as response and the
    others as revisits. Rows that repeat a page_id with the same html are stored alike.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    firsts = (
        pages.where(F.octet_length("html") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    pages = pages.join(firsts, "digest", "left").withColumn("again", F.coalesce(F.col("first_page") != F.col("page_id"), F.lit(False)))
    # A URL is one header line: what cannot stand there is written as in a URL.
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    own, stored = F.format_string("<urn:uuid:%s>", _record_id(F.col("page_id"), F.col("digest"))), F.format_string("<urn:uuid:%s>", _record_id(F.col("first_page"), F.col("digest")))
    payload = [("WARC-Record-ID", own), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))]
    http = F.concat(F.lit(_HTTP), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    profile = F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    response = F.when(
        F.col("again"), _record("revisit", [*payload, ("WARC-Profile", profile), ("WARC-Refers-To", stored)], "application/http; msgtype=response", http)
    ).otherwise(_record("response", payload, "application/http; msgtype=response", F.concat(http, "html")))
    beside = [("WARC-Concurrent-To", own), ("WARC-Target-URI", uri)]
    request, metadata = ([("WARC-Record-ID", F.format_string("<urn:uuid:%s>", F.uuid())), *beside] for _ in range(2))
    request = _record("request", request, "application/http; msgtype=request", F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n")))
    known = F.concat(
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
        F.when(F.col("again"), F.concat(F.lit("stored-with-page-id: "), F.col("first_page").cast("string"), F.lit("\r\n"))).otherwise(""),
    )
    metadata = _record("metadata", metadata, "application/warc-fields", known)
    records = pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4 : at]


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives in a folder, gzipped or not. A response's size and
    digest are taken from its payload, a revisit's from its headers. Without `payloads` the
    payloads themselves are left out."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.string()) for c in ("kind", "record_id", "concurrent_to", "refers_to", "digest")] + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_buffer().to_pybytes()
                rows = []
                for head, block in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    kind, size, payload, fields = head.get("warc-type"), None, None, None
                    digest = head.get("warc-payload-digest", "").removeprefix("sha256:") or None
                    if kind in ("response", "revisit"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = len(payload)
                        if kind == "response":
                            digest = hashlib.sha256(payload).hexdigest()
                        else:
                            size = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
                            payload = None
                    elif kind == "metadata":
                        fields = [(name, value.strip()) for name, _, value in (x.partition(":") for x in block.decode().split("\r\n") if x)]
                    rows.append((kind, head.get("warc-record-id"), head.get("warc-concurrent-to"), head.get("warc-refers-to"), digest, size, fields, payload if payloads else None))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata records beside it.

    The columns are structs: response, request, metadata; the last two are null if no record
    names the response. If several do, one of them is taken.
    """
    whole = records.where("kind in ('response', 'revisit')").select("record_id", F.struct(*[c for c in records.columns if c not in ("concurrent_to", "fields")]).alias("response"))
    for kind in ("request", "metadata"):
        other = records.where(F.col("kind") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
        whole = whole.join(other.agg(F.first(F.struct(F.col("record_id").alias("id"), "fields")).alias(kind)), "record_id", "left")
    return whole.drop("record_id")
