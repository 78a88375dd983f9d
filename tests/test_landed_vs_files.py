"""Landed lines parsed with from_csv against Spark's own CSV file reader on the same text."""

import os

from pyspark.sql import functions as F

from loadcheck.plans.dataset import LEDGER, PARTY, Dataset
from loadcheck.sources import csvread, sniff
from loadcheck.sources.options import CsvDialect


def file_text(ds, feed, name):
    lines = ds.lines.where((F.col("feed") == feed) & (F.col("file_name") == name)).orderBy("line_no")
    return [r.line for r in lines.select("line").collect()]


def compare(spark, ds, feed, name, schema, dialect, folder):
    lines = file_text(ds, feed, name)
    path = os.path.join(folder, f"{feed.replace('/', '_')}_{name}")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))
    from_lines = csvread.read_landed_source(ds.lines, f"{feed}/{name}", schema, dialect).rows().collect()
    from_file = csvread.read_csv_files(spark, path, schema, dialect).rows().collect()
    assert sorted(map(tuple, from_lines), key=repr) == sorted(map(tuple, from_file), key=repr), (feed, name)
    return lines


def test_single_line_reads_agree(spark, data_dir, scratch_dir):
    ds = Dataset(spark, os.path.join(data_dir, "sf0.001"))
    files = ds.lines.select("feed", "file_name").distinct().orderBy("feed", "file_name").collect()
    dialects = {}
    for kind, prefix in ((LEDGER, "finance/ledger"), (PARTY, "registry/party/")):
        for r in sniff.feed_dialects(ds.lines, ds.read_schema(kind).fieldNames(), prefix).collect():
            dialects[r.feed] = CsvDialect(sep=r.sep, header=r.header)
    checked = 0
    for f in files:
        kind = PARTY if f.feed.startswith("registry/party/") else LEDGER
        dialect = dialects[f.feed]
        if not dialect.header:
            first = file_text(ds, f.feed, f.file_name)[:1]
            if first and first[0].startswith("\ufeff"):
                continue
        compare(spark, ds, f.feed, f.file_name, ds.read_schema(kind), dialect, scratch_dir)
        checked += 1
    assert checked > 10


def test_multi_line_reads_agree_on_lf_files(spark, data_dir, scratch_dir):
    ds = Dataset(spark, os.path.join(data_dir, "sf0.01"))
    lines = ds.lines.where(F.col("feed").startswith("finance/ledger"))
    odd = (F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2 == 1
    per_file = lines.groupBy("feed", "file_name").agg(
        F.max(F.col("line").endswith("\r").cast("int")).alias("crlf"), F.max(odd.cast("int")).alias("odd")
    )
    chosen = per_file.where((F.col("crlf") == 0) & (F.col("odd") == 1)).orderBy("feed", "file_name").limit(3).collect()
    assert chosen
    for f in chosen:
        d = ds.dialect(f.feed)
        dialect = CsvDialect(sep=d.sep, header=d.header, multiline=True)
        compare(spark, ds, f.feed, f.file_name, ds.read_schema(LEDGER), dialect, scratch_dir)
