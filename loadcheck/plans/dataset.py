"""Checks and reads over a dataset folder: the project's tables stored as Parquet.

A dataset folder holds one ``<table>.parquet`` per table: the landing zone
(``landing_lines``), the stored rows of the destinations (``ledger_entries`` for
``finance.ledger_entries``, ``party_records`` for ``registry.party_records``), the
declared schemas (``target_columns``), the load queue (``load_requests``) and the
expected fingerprints (``expectations``).  Each function here takes a session and the
folder and returns a DataFrame; none writes to a destination (a numbered sort writes a
checkpoint).

Reads of single landed files pick their file from the data: the largest file of the kind
asked for (ties by feed and name), read in its feed's dialect (:mod:`loadcheck.sources.sniff`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcheck.functions.snapshot import generate_snapshot_id
from loadcheck.operators.columns import drop_columns, row_concat, select_columns, stamp_snapshot
from loadcheck.operators.duplicates import approx_distinct_rows_by, duplicate_rows_by
from loadcheck.operators.entries import daily_balances, one_copy_of_each
from loadcheck.operators.fingerprint import fingerprint
from loadcheck.operators.ordering import numbered, partition_report
from loadcheck.plans import verify
from loadcheck.session import ensure_checkpoint_dir
from loadcheck.sources import csvread, sniff
from loadcheck.sources.declarations import destination_schema as declared_columns
from loadcheck.sources.declarations import lookup
from loadcheck.sources.options import DROPMALFORMED, FAILFAST, CsvDialect, resolve_dialect

LEDGER = "finance.ledger_entries"
LEDGER_BY_DAY = "finance.ledger_entries_by_day"
PARTY = "registry.party_records"
LEDGER_FEEDS = "finance/ledger"
PARTY_FEEDS = "registry/party/"
SNAPSHOT = "snapshot_id"

# Destinations and the stored tables holding their rows; a declared destination without
# stored rows starts empty.
STORED_ROWS = {LEDGER: "ledger_entries", PARTY: "party_records"}


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def lines(self) -> DataFrame:
        return self.table("landing_lines")

    @property
    def declarations(self) -> DataFrame:
        return self.table("target_columns")

    def destination(self, name: str) -> DataFrame | None:
        """Stored rows of a destination declared exactly as ``name``; None if undeclared."""
        declaration = lookup(self.declarations, name)
        if declaration is None:
            return None
        if name in STORED_ROWS:
            return self.table(STORED_ROWS[name]).select(*[f"`{c}`" for c in declaration.column_names])
        return self.spark.createDataFrame([], declaration.schema())

    def read_schema(self, name: str, exclude: Sequence[str] = (SNAPSHOT,)):
        declaration = lookup(self.declarations, name)
        if declaration is None:
            raise LookupError(f"destination {name!r} is not declared")
        return declaration.schema(exclude)

    def file_columns(self, feed: str) -> list[str]:
        target = PARTY if feed.startswith(PARTY_FEEDS) else LEDGER
        return self.read_schema(target).fieldNames()

    def dialect(self, feed: str) -> CsvDialect:
        return sniff.dialect_of(self.lines, feed, self.file_columns(feed))

    def largest_file(self, prefix: str, where: F.Column | None = None) -> tuple[str, str]:
        files = sniff.files_of(self.lines, prefix)
        if where is not None:
            files = files.where(where)
        row = files.orderBy(F.desc("n_lines"), "feed", "file_name").limit(1).collect()
        if not row:
            raise LookupError(f"no landed file under {prefix!r}")
        return row[0].feed, row[0].file_name

    def busiest_feed(self, prefix: str) -> str:
        files = sniff.files_of(self.lines, prefix)
        row = (
            files.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("n_lines").alias("m"))
            .orderBy(F.desc("n"), F.desc("m"), "feed")
            .limit(1)
            .collect()
        )
        if not row:
            raise LookupError(f"no feed under {prefix!r}")
        return row[0].feed


# ---------------------------------------------------------------------------- fingerprints


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of the whole ledger destination over all nine columns."""
    return fingerprint(Dataset(spark, folder).table("ledger_entries"))


def fingerprint_column_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint over entry_id, amount, snapshot_id, sorted on booked_at, entry_id."""
    df = Dataset(spark, folder).table("ledger_entries")
    return fingerprint(df, ["entry_id", "amount", "snapshot_id"], ["booked_at", "entry_id"])


def fingerprint_tied_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint sorted on account_ref alone: a heavily tied, skewed key."""
    df = Dataset(spark, folder).table("ledger_entries")
    return fingerprint(df, order_by=["account_ref"])


def fingerprint_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One fingerprint per load id of the ledger destination."""
    df = Dataset(spark, folder).table("ledger_entries")
    return fingerprint(df, by=[SNAPSHOT])


def duplicate_rows_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows_by(Dataset(spark, folder).table("ledger_entries"), SNAPSHOT)


def approx_distinct_rows_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_rows_by(Dataset(spark, folder).table("ledger_entries"), SNAPSHOT)


# ---------------------------------------------------------------------------- verification


def verify_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored expectation checked against its stored destination."""
    ds = Dataset(spark, folder)
    return verify.verify_expectations(spark, ds.table("expectations"), ds.destination)


def verify_table(spark: SparkSession, folder: str) -> DataFrame:
    """The expectation with the lowest id, checked against its destination."""
    ds = Dataset(spark, folder)
    expectations = ds.table("expectations")
    first = expectations.agg(F.min("expectation_id")).collect()[0][0]
    return verify.verify_table(spark, expectations, first, ds.destination)


# ---------------------------------------------------------------------------- destinations


def table_scan(spark: SparkSession, folder: str, name: str = LEDGER) -> DataFrame:
    """Every stored row of a destination read by its exact name."""
    df = Dataset(spark, folder).destination(name)
    if df is None:
        raise LookupError(f"destination {name!r} does not exist")
    return df


def destination_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns of the by-day ledger, less snapshot_id (TITLE and unknown names
    in the list exclude nothing)."""
    exclude = [SNAPSHOT, "TITLE", "no_such_column", SNAPSHOT]
    return declared_columns(Dataset(spark, folder).declarations, LEDGER_BY_DAY, exclude)


# ---------------------------------------------------------------------------- column operators


def drop_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    return drop_columns(Dataset(spark, folder).table("ledger_entries"), ["amount", "no_such_column", "TITLE"])


def select_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    return select_columns(Dataset(spark, folder).table("ledger_entries"), ["snapshot_id", "entry_id", "amount"])


def row_concat_query(spark: SparkSession, folder: str) -> DataFrame:
    return row_concat(Dataset(spark, folder).table("ledger_entries"))


def sort_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows numbered by their place in (booked_on, entry_id, row text) order."""
    ensure_checkpoint_dir(spark)
    return numbered(Dataset(spark, folder).table("ledger_entries"), ["booked_on", "entry_id"])


def repartition_rows_query(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return partition_report(Dataset(spark, folder).table("ledger_entries"), n)


# ---------------------------------------------------------------------------- CSV reads


def _read_file(ds: Dataset, feed: str, name: str, schema, dialect: CsvDialect) -> csvread.CsvRead:
    return csvread.read_landed_source(ds.lines, f"{feed}/{name}", schema, dialect)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The largest landed party file read as id, title, ref."""
    ds = Dataset(spark, folder)
    feed, name = ds.largest_file(PARTY_FEEDS)
    return _read_file(ds, feed, name, ds.read_schema(PARTY), ds.dialect(feed)).rows()


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The largest landed ledger file read into the eight typed ledger columns."""
    ds = Dataset(spark, folder)
    feed, name = ds.largest_file(LEDGER_FEEDS)
    return _read_file(ds, feed, name, ds.read_schema(LEDGER), ds.dialect(feed)).rows()


def csv_header(spark: SparkSession, folder: str) -> DataFrame:
    """The largest party file read with header true, false and unset, tagged."""
    ds = Dataset(spark, folder)
    feed, name = ds.largest_file(PARTY_FEEDS)
    sep = ds.dialect(feed).sep
    schema = ds.read_schema(PARTY)
    out = None
    for mode, flag in (("true", True), ("false", False), ("unset", None)):
        rows = _read_file(ds, feed, name, schema, resolve_dialect(flag, {"sep": sep})).rows()
        rows = rows.select(F.lit(mode).alias("header_mode"), *rows.columns)
        out = rows if out is None else out.unionByName(rows)
    return out


def csv_options(spark: SparkSession, folder: str) -> DataFrame:
    """The largest party file read with pass-through options whose header beats the flag."""
    ds = Dataset(spark, folder)
    feed, name = ds.largest_file(PARTY_FEEDS)
    dialect = ds.dialect(feed)
    options = [("SEP", dialect.sep), ("Header", str(dialect.header).upper()), ("mode", "permissive")]
    resolved = resolve_dialect(not dialect.header, options)
    return _read_file(ds, feed, name, ds.read_schema(PARTY), resolved).rows()


def csv_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the party feed with the most files, read as one table."""
    ds = Dataset(spark, folder)
    feed = ds.busiest_feed(PARTY_FEEDS)
    return csvread.read_landed_source(ds.lines, feed + "/", ds.read_schema(PARTY), ds.dialect(feed)).rows()


def csv_dropmalformed(spark: SparkSession, folder: str) -> DataFrame:
    """The largest ledger file, keeping only records that fit the schema exactly."""
    ds = Dataset(spark, folder)
    feed, name = ds.largest_file(LEDGER_FEEDS)
    d = ds.dialect(feed)
    dialect = CsvDialect(sep=d.sep, header=d.header, mode=DROPMALFORMED)
    return _read_file(ds, feed, name, ds.read_schema(LEDGER), dialect).rows()


def failfast_report(lines: DataFrame, feed: str, schema, dialect: CsvDialect) -> DataFrame:
    """Per file of a feed read on its own in fail-fast mode: file_name, outcome, n_rows.

    One job over the whole feed: records are parsed once and counted per file.
    """
    selected = csvread.select_source(lines, feed + "/")
    parsed = csvread.read_landed(selected, schema, dialect).frame
    per_file = parsed.groupBy(F.col(csvread.FILE).alias("file_name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(csvread.malformed(parsed).cast("long")).alias("bad")
    )
    files = sniff.files_of(selected).select("file_name")
    joined = files.join(per_file, "file_name", "left")
    ok = F.coalesce(F.col("bad"), F.lit(0)) == 0
    return joined.select(
        "file_name",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(ok, F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n_rows"),
    )


def csv_failfast(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-fast outcome of each file of the ledger feed with the most files."""
    ds = Dataset(spark, folder)
    feed = ds.busiest_feed(LEDGER_FEEDS)
    d = ds.dialect(feed)
    return failfast_report(ds.lines, feed, ds.read_schema(LEDGER), CsvDialect(sep=d.sep, header=d.header, mode=FAILFAST))


def csv_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """A ledger file with LF line ends read with multi-line records.

    The largest such file holding a line with an odd number of quotes, if any.
    """
    ds = Dataset(spark, folder)
    lines = ds.lines.where(F.col("feed").startswith(LEDGER_FEEDS))
    per_file = lines.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("crlf"),
        F.max(((F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2).cast("int")).alias("odd"),
    )
    row = (
        per_file.where(F.col("crlf") == 0)
        .orderBy(F.desc("odd"), F.desc("n_lines"), "feed", "file_name")
        .limit(1)
        .collect()
    )
    if not row:
        raise LookupError("no ledger file with LF line ends")
    feed, name = row[0].feed, row[0].file_name
    d = ds.dialect(feed)
    dialect = CsvDialect(sep=d.sep, header=d.header, multiline=True)
    return _read_file(ds, feed, name, ds.read_schema(LEDGER), dialect).rows()


def snapshot_stamp(spark: SparkSession, folder: str, snapshot_id: str = "rerun-20260314") -> DataFrame:
    """The largest party file read and stamped with a supplied load id."""
    return stamp_snapshot(csv_scan(spark, folder), snapshot_id, SNAPSHOT)


def snapshot_id_generate(spark: SparkSession, folder: str, suffix: str | None = None) -> DataFrame:
    """The largest party file read and stamped with a load id generated at the load's start."""
    started = generate_snapshot_id(suffix=suffix)
    return stamp_snapshot(csv_scan(spark, folder), started, SNAPSHOT)


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's balance at the end of each booking day, repeated loads counted once."""
    entries = Dataset(spark, folder).table("ledger_entries")
    return daily_balances(one_copy_of_each(entries, [SNAPSHOT, "entry_id"]))


# ---------------------------------------------------------------------------- landing zone


def landing_feeds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed of the landing zone with its dialect, files, lines and line ends."""
    from loadcheck.plans.landing import landing_feeds

    ds = Dataset(spark, folder)
    columns = {LEDGER_FEEDS: ds.file_columns(LEDGER_FEEDS), PARTY_FEEDS: ds.file_columns(PARTY_FEEDS)}
    return landing_feeds(ds.lines, columns)


def resent_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that repeat an earlier file of their feed line for line."""
    from loadcheck.plans.landing import resent_files

    return resent_files(Dataset(spark, folder).lines)
