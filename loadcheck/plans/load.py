"""Loading landed CSV into destinations: one request, or a whole queue of requests.

A load request names a destination, a source path (one landed file ``feed/file_name``, or
a feed folder ``feed`` / ``feed/``), a header flag and pass-through CSV options, an
optional load-id column and id, a save mode, partition columns, excluded columns and an
optional partition count.  A load:

1. looks up the destination's declared schema, and stops before reading anything when
   the destination is not declared exactly under that name (``missing_target``);
2. checks the request: a known save mode, partition columns equal to the declared ones,
   a partition count of at least 1; ``ignore`` and ``errorifexists`` on an existing
   destination end here as ``ignored`` and ``failed``;
3. reads the source by position with the declared schema less the excluded columns
   (:mod:`loadcheck.sources.csvread`); a missing source or a failing fail-fast read is
   ``failed``;
4. stamps the load id on every row, when asked: the request's id, or one generated from
   the load's start time (:mod:`loadcheck.functions.snapshot`);
5. rejects the whole batch if a required column is null anywhere (``rejected``);
6. writes the batch with the save mode (``loaded``).

Running a queue of requests (:func:`run_load_requests`) gives the same destinations and
outcomes as running them one at a time in ``requested_at`` order (ties by ``load_id``),
but as a handful of Spark jobs rather than several per request:

- a request reads one landed file or a whole folder.  Requests differ in header flag, parse
  mode, load id and save mode, but there are few ways of reading records: separator, other
  reader options, record mode (single or multi-line) and read schema.  Each needed line is
  stored once, with the ways in which requests read its file, and parsed once for each;
- records that are malformed, hold nulls in required columns, or come first in their file
  are counted per file and per folder; no parsed record is stored for this.  The counts,
  joined with the requests, decide each outcome, so a request for a folder costs no more
  than one for a file, however many files the folder has;
- each destination is then written once: an append of every loaded batch, or, when a
  loaded overwrite is among them, an overwrite with the batches from the last loaded
  overwrite on, which is what sequential runs would leave.  Only the files of these batches
  are parsed again, and only here are their records stamped and repeated for each load.
  Destinations are written side by side.

Outcomes do not depend on order: a declared destination exists from the start and stays
(nothing in a queue drops one), so ``ignore`` is always ``ignored`` and ``errorifexists``
always ``failed`` on it.  Only the destination's content depends on order, and the final
write above reproduces it.  Generated load ids use the run's start time for every load of
the run.
"""

from __future__ import annotations

import datetime as _dt
import json
import operator
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcheck.functions.snapshot import generate_snapshot_id
from loadcheck.functions.text import quote_name
from loadcheck.functions.typed import sql_string
from loadcheck.operators.fingerprint import fingerprint_value
from loadcheck.sources import csvread
from loadcheck.sources.declarations import Declaration, lookup_all
from loadcheck.sources.options import DROPMALFORMED, FAILFAST, CsvDialect, resolve_dialect
from loadcheck.warehouse import (
    FAILED,
    IGNORED,
    LOADED,
    MISSING_TARGET,
    REJECTED,
    WORKING,
    Warehouse,
)

OUTCOME_SCHEMA = "load_id BIGINT, status STRING, rows_written BIGINT"

_LOAD = "load_id"
_BRANCH = "_lc_branch"
_WAYS = "_lc_ways"
_BAD = "_lc_bad"
_NULLS = "_lc_nulls"
# Records that a request reads at all, and those that its parse mode keeps.
_READ = f"NOT (_lc_header AND {csvread.FIRST})"
_KEPT = f"NOT ({_BAD} AND _lc_csv_mode = '{DROPMALFORMED}')"


@dataclass
class LoadContext:
    """Where loads read from and write to."""

    spark: SparkSession
    warehouse: Warehouse
    declarations: DataFrame
    lines: DataFrame


def _mode_column(mode: F.Column) -> F.Column:
    m = F.lower(F.trim(mode))
    return (
        F.when(m == "append", "append")
        .when(m == "overwrite", "overwrite")
        .when(m == "ignore", "ignore")
        .when(m.isin("error", "errorifexists", "default"), "errorifexists")
    )


def _dialect_key() -> F.Column:
    return F.to_json(F.struct(F.col("with_header").alias("h"), F.col("csv_options").alias("o")))


def _schema_key() -> F.Column:
    return F.to_json(F.struct(F.col("target_table").alias("t"), F.col("exclude_columns").alias("x")))


def _declared_partitions(declared: dict[str, Declaration]) -> F.Column:
    expr = None
    for name, d in declared.items():
        value = F.array(*[F.lit(c) for c in d.partition_columns]).cast("array<string>")
        expr = F.when(F.col("target_table") == name, value) if expr is None else expr.when(F.col("target_table") == name, value)
    return expr if expr is not None else F.lit(None).cast("array<string>")


def _faults(declared: dict[str, Declaration]) -> dict[str, F.Column]:
    """What can be wrong with a request for an existing destination, whatever its source holds."""
    partitions = F.coalesce(F.col("partition_columns"), F.array().cast("array<string>"))
    return {
        "write_mode": F.col("_lc_mode").isNull(),
        "partition_columns": partitions != _declared_partitions(declared),
        "num_partitions": F.coalesce(F.col("num_partitions") < 1, F.lit(False)),
        "target_exists": F.coalesce(F.col("_lc_mode") == "errorifexists", F.lit(False)),
    }


def _pre_status(declared: dict[str, Declaration]) -> F.Column:
    """Outcome fixed before reading, or null when the source must be read."""
    return (
        F.when(~F.col("target_table").isin(list(declared)), F.lit(MISSING_TARGET))
        .when(reduce(operator.or_, _faults(declared).values()), F.lit(FAILED))
        .when(F.col("_lc_mode") == "ignore", F.lit(IGNORED))
    )


def _source_keys(requests: DataFrame) -> DataFrame:
    path = F.regexp_replace(F.col("source_path"), "/+$", "")
    return requests.select(
        "*",
        path.alias("_lc_path"),
        F.col("source_path").endswith("/").alias("_lc_folder_only"),
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("_lc_dir"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("_lc_base"),
    )


def request_sources(lines: DataFrame, requests: DataFrame, carry: Sequence[str]) -> DataFrame:
    """What each request reads: ``carry`` columns, feed, and file_name, which is null for the
    whole folder.

    Folders are not expanded to their files, so there are no more rows than requests (one
    more where a path names both a folder and a file).  A request without any is missing its
    source.
    """
    files = lines.select("feed", "file_name").distinct()
    folders = files.select("feed").distinct()
    req = requests.select(*carry, "_lc_path", "_lc_folder_only", "_lc_dir", "_lc_base")
    by_folder = req.join(folders, req["_lc_path"] == folders["feed"]).select(*carry, "feed", F.lit(None).cast("string").alias("file_name"))
    by_file = (
        req.where(~F.col("_lc_folder_only"))
        .join(files, (req["_lc_dir"] == files["feed"]) & (req["_lc_base"] == files["file_name"]))
        .select(*carry, "feed", "file_name")
    )
    return by_folder.unionByName(by_file)


def _expanded(sources: DataFrame, files: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Sources with a row for every file of a folder: ``carry`` columns, feed, file_name."""
    columns = [*carry, "feed", "file_name"]
    folders = sources.where(F.col("file_name").isNull()).drop("file_name")
    whole = folders.join(files.select("feed", "file_name"), "feed").select(*columns)
    return whole.unionByName(sources.where(F.col("file_name").isNotNull()).select(*columns))


def _checked_records(parsed: DataFrame, declaration: Declaration, schema: T.StructType) -> DataFrame:
    """Parsed records in the destination's declared columns (excluded ones null), with what
    the requests' outcomes depend on: which record is first, malformed, or lacks what."""
    read = set(schema.fieldNames())
    columns = [
        f"CAST({quote_name(c.name) if c.name in read else 'NULL'} AS {c.data_type}) AS {quote_name(c.name)}"
        for c in declaration.columns
    ]
    missing = [f"IF({quote_name(c) if c in read else 'NULL'} IS NULL, {sql_string(c)}, NULL)" for c in declaration.required]
    return parsed.selectExpr(
        _BRANCH,
        f"{csvread.FEED} AS feed",
        f"{csvread.FILE} AS file_name",
        f"{csvread.LINE_NO} AS line_no",
        csvread.FIRST,
        f"(NOT {csvread.FIELD_COUNT_OK} OR NOT {csvread.VALUES_OK} OR {csvread.OPEN_QUOTE}) AS {_BAD}",
        f"array_compact(array({', '.join(missing)})) AS {_NULLS}" if missing else f"CAST(array() AS array<string>) AS {_NULLS}",
        *columns,
    )


def _in_parallel(task, items) -> None:
    """Run independent Spark jobs side by side from a few driver threads."""
    if len(items) <= 1:
        for item in items:
            task(item)
        return
    with ThreadPoolExecutor(max_workers=min(4, len(items))) as pool:
        for _ in pool.map(task, items):
            pass


def _plans(spark: SparkSession, requests: DataFrame) -> tuple[DataFrame, dict[str, tuple[str, tuple[str, ...]]]]:
    """Dialects and read schemas of the requests to read, from one small collect.

    The distinct (header flag, options, target, excluded columns) combinations are a small
    vocabulary.  Dialects are resolved on the driver and come back as a table of known,
    small size; read schemas are returned by key.
    """
    rows = (
        requests.select("_lc_dkey", "_lc_skey", "with_header", "csv_options", "target_table", "exclude_columns")
        .dropDuplicates(["_lc_dkey", "_lc_skey"])
        .collect()
    )
    dialects, schemas = {}, {}
    for r in rows:
        d = resolve_dialect(r.with_header, r.csv_options)
        dialects[r._lc_dkey] = (r._lc_dkey, d.sep, d.multiline, d.header, d.mode, json.dumps(d.extra))
        schemas[r._lc_skey] = (r.target_table, tuple(r.exclude_columns or ()))
    schema = "_lc_dkey STRING, _lc_sep STRING, _lc_multiline BOOLEAN, _lc_header BOOLEAN, _lc_csv_mode STRING, _lc_extra STRING"
    return spark.createDataFrame(list(dialects.values()), schema), schemas


def known_requests(ctx: LoadContext, requests: DataFrame, start: _dt.datetime | None) -> DataFrame:
    """Requests with the columns that the steps below need; ``_lc_pre`` is the outcome where
    it is known before reading, else null."""
    generated = generate_snapshot_id(start or _dt.datetime.now(_dt.timezone.utc))
    columns = (
        _LOAD, "target_table", "source_path", "with_header", "snapshot_column", "snapshot_id", "write_mode",
        "partition_columns", "exclude_columns", "csv_options", "num_partitions", "requested_at",
    )
    stamp = F.when(F.col("snapshot_column").isNotNull(), F.coalesce("snapshot_id", F.lit(generated)))
    requests = _source_keys(requests.select(*columns)).select(
        "*",
        _mode_column(F.col("write_mode")).alias("_lc_mode"),
        _dialect_key().alias("_lc_dkey"),
        _schema_key().alias("_lc_skey"),
        F.col("snapshot_column").alias("_lc_stamp_column"),
        stamp.alias("_lc_stamp_value"),
    )
    return requests.withColumn("_lc_pre", _pre_status(_existing(ctx)))


def _existing(ctx: LoadContext) -> dict[str, Declaration]:
    return {n: d for n, d in lookup_all(ctx.declarations).items() if ctx.warehouse.exists(n)}


def request_faults(ctx: LoadContext) -> dict[str, F.Column]:
    """Causes of failure that lie in the request, each with a condition on :func:`known_requests`."""
    return _faults(_existing(ctx))


@dataclass(frozen=True)
class _Way:
    """A way of reading records: a dialect, and the read schema of a destination."""

    branch: int
    dialect: CsvDialect
    target: str
    exclude: tuple[str, ...]


class RequestedFiles:
    """The lines of the files that some requests read, and what their records are like."""

    def __init__(self, ctx: LoadContext, to_read: DataFrame):
        spark, self.warehouse = ctx.spark, ctx.warehouse
        self.tables: list[str] = []
        self.declared = lookup_all(ctx.declarations)
        dialects, schemas = _plans(spark, to_read)
        # The dialects are as few as the option lists in use.
        to_read = to_read.join(dialects, "_lc_dkey")
        ways = ["_lc_sep", "_lc_multiline", "_lc_extra", "_lc_skey"]
        carry = [_LOAD, "_lc_stamp_column", "_lc_stamp_value", "_lc_header", "_lc_csv_mode"]
        sources = request_sources(ctx.lines, to_read, carry + ways).withColumn(_BRANCH, F.xxhash64(*ways))
        #: What each request reads, and how it treats the records there.
        self.sources = self.store("sources", sources)
        read = self.sources.select("feed", "file_name", _BRANCH).distinct()
        files = _expanded(read, ctx.lines.select("feed", "file_name").distinct(), [_BRANCH])
        branches = F.array_sort(F.collect_set(_BRANCH)).alias(_WAYS)
        #: Every file that is read, with the ways in which it is.
        self.files = self.store("files", files.groupBy("feed", "file_name").agg(branches))
        lines = ctx.lines.select("feed", "file_name", "line_no", "line").join(self.files, ["feed", "file_name"])
        self.lines = self.store("lines", lines)
        self.ways = [
            _Way(
                way[_BRANCH],
                CsvDialect(sep=way._lc_sep, multiline=way._lc_multiline, extra=tuple(map(tuple, json.loads(way._lc_extra)))),
                *schemas[way._lc_skey],
            )
            for way in self.sources.select(_BRANCH, *ways).distinct().collect()
        ]
        self._found: DataFrame | None = None

    def store(self, kind: str, rows: DataFrame) -> DataFrame:
        """Rows as a working table, until :meth:`drop`."""
        name = f"{WORKING}{kind}_{uuid.uuid4().hex[:12]}"
        self.warehouse.create_from(name, rows)
        self.tables.append(name)
        return self.warehouse.read(name)

    def records(self, target: str | None = None) -> list[DataFrame]:
        """Records of each way of reading, for all destinations or one; see :func:`_checked_records`."""
        by_dialect: dict[CsvDialect, list[_Way]] = {}
        for way in self.ways:
            if target in (None, way.target):
                by_dialect.setdefault(way.dialect, []).append(way)
        parts = []
        for dialect, ways in by_dialect.items():
            cut = None
            if dialect.multiline:
                # Such records are cut from many lines, so that is done once for all schemas.
                own = self.lines.where(F.arrays_overlap(_WAYS, F.array(*[F.lit(w.branch) for w in ways])))
                cut = self.store("cut", csvread.landed_records(own, dialect, [_WAYS], mark_first=True))
            for way in ways:
                reads = F.array_contains(_WAYS, way.branch)
                read = cut.where(reads) if cut else csvread.landed_records(self.lines.where(reads), dialect, mark_first=True)
                declaration = self.declared[way.target]
                schema = declaration.schema(way.exclude)
                parsed = csvread.parse_records(read.withColumn(_BRANCH, F.lit(way.branch)), schema, dialect, [_BRANCH, csvread.FIRST])
                parts.append(_checked_records(parsed, declaration, schema))
        return parts

    def counts(self) -> DataFrame:
        """Records that each request reads (header lines left out) by what is wrong with them:
        ``n``, ``kept`` by the parse mode, ``bad``, ``missing`` (required columns that stay
        null), and ``file_name`` and ``line_no`` of the first such record."""
        alike = [_BRANCH, csvread.FIRST, _BAD, _NULLS]
        if self._found is None:
            columns = ["feed", "file_name", *alike, "line_no"]
            kind = f"feed STRING, file_name STRING, {_BRANCH} LONG, {csvread.FIRST} BOOLEAN, {_BAD} BOOLEAN, {_NULLS} ARRAY<STRING>, line_no INT"
            parts = [part.select(columns) for part in self.records()] or [self.warehouse.spark.createDataFrame([], kind)]
            found = reduce(DataFrame.unionByName, parts).groupBy("feed", "file_name", *alike)
            self._found = self.store("counts", found.agg(F.count("*").alias("n"), F.min("line_no").alias("line_no")))
        first = F.min(F.struct("file_name", "line_no")).alias("first")
        by_folder = self._found.groupBy("feed", *alike).agg(F.sum("n").alias("n"), first).select("feed", *alike, "n", "first.*")
        whole = F.col("file_name").isNull()
        of_folders = self.sources.where(whole).drop("file_name").join(by_folder, ["feed", _BRANCH])
        of_files = self.sources.where(~whole).join(self._found, ["feed", "file_name", _BRANCH])
        stamped = F.coalesce(F.array("_lc_stamp_column"), F.array())
        return of_folders.unionByName(of_files).where(_READ).select(
            _LOAD, "feed", "file_name", "line_no", "n", F.expr(_KEPT).alias("kept"), F.col(_BAD).alias("bad"),
            F.array_except(_NULLS, stamped).alias("missing"),
        )

    def drop(self) -> None:
        for name in self.tables:
            self.warehouse.drop(name)


def request_outcomes(requests: DataFrame, files: RequestedFiles) -> DataFrame:
    """Each request's outcome and batch size, before anything is written."""
    lacking = F.col("kept") & (F.size("missing") > 0)
    counts = files.counts().groupBy(_LOAD).agg(
        F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).alias("n_kept"),
        F.max("bad").alias("any_bad"),
        F.max(lacking).alias("any_lacking"),
    )
    found = files.sources.groupBy(_LOAD).agg(F.max(F.col("_lc_csv_mode") == FAILFAST).alias("failfast"))
    status = (
        F.when(F.col("_lc_pre").isNotNull(), F.col("_lc_pre"))
        .when(F.col("failfast").isNull(), FAILED)
        .when(F.col("failfast") & F.col("any_bad"), FAILED)
        .when(F.col("any_lacking"), REJECTED)
        .otherwise(LOADED)
    )
    known = requests.join(found, _LOAD, "left").join(counts, _LOAD, "left").withColumn("status", status)
    written = F.when(F.col("status") == LOADED, F.coalesce("n_kept", F.lit(0))).otherwise(0).cast("long")
    return known.select(_LOAD, "target_table", "_lc_mode", "requested_at", "status", written.alias("rows_written"))


def standing_loads(log: DataFrame) -> DataFrame:
    """Loaded requests whose batches remain: all from the last loaded overwrite of their destination on."""
    order = F.struct("requested_at", _LOAD)
    last = F.max(F.when(F.col("_lc_mode") == "overwrite", order)).over(Window.partitionBy("target_table"))
    loaded = log.where(F.col("status") == LOADED).withColumn("_lc_last", last)
    return loaded.where(F.col("_lc_last").isNull() | (order >= F.col("_lc_last"))).drop("_lc_last")


def loaded_rows(files: RequestedFiles, declaration: Declaration, loads: DataFrame) -> DataFrame:
    """The rows that some loads (``load_id``) write to a destination, stamped with their load ids."""
    carry = [_LOAD, _BRANCH, "_lc_stamp_column", "_lc_stamp_value", "_lc_header", "_lc_csv_mode"]
    sources = files.sources.join(loads.select(_LOAD), _LOAD, "left_semi")
    # Stored, so that its true size is known and records need no shuffle to meet a short list.
    read = files.store("loads", _expanded(sources, files.files, carry))
    rows = reduce(DataFrame.unionByName, files.records(declaration.name)).join(read, ["feed", "file_name", _BRANCH])
    stamped = [
        f"IF(_lc_stamp_column <=> {sql_string(c.name)}, CAST(_lc_stamp_value AS {c.data_type}), {quote_name(c.name)}) AS {quote_name(c.name)}"
        for c in declaration.columns
    ]
    return rows.where(f"{_READ} AND {_KEPT}").selectExpr(*stamped)


class VerificationFailed(RuntimeError):
    """A destination does not hold what its loads should have left there."""


def run_load_requests(
    ctx: LoadContext, requests: DataFrame, start: _dt.datetime | None = None, verify: bool = False
) -> DataFrame:
    """Run every request in ``requests``; one outcome row per request.

    With ``verify``, each destination is read back after its write, and its fingerprint over all
    columns compared with that of the rows that should stand there; a difference raises
    :class:`VerificationFailed` and leaves the loads in place.

    Returns ``load_id, status, rows_written`` from a run-log table written in the
    warehouse, so the result does not depend on the staged data, which is dropped.
    """
    warehouse = ctx.warehouse
    requests = known_requests(ctx, requests, start)
    files = RequestedFiles(ctx, requests.where(F.col("_lc_pre").isNull()))
    log_name = f"loadcheck_runs.outcomes_{uuid.uuid4().hex[:12]}"
    warehouse.create_from(log_name, request_outcomes(requests, files))
    files.drop()
    log = warehouse.read(log_name)

    # One write per destination, equal to running its loaded requests in order.
    loaded = log.where(F.col("status") == LOADED).groupBy("target_table").agg(F.max(F.col("_lc_mode") == "overwrite").alias("anew"))
    anew = {r.target_table: r.anew for r in loaded.collect()}
    if not anew:
        return log.select(_LOAD, "status", "rows_written")
    standing = standing_loads(log)
    files = RequestedFiles(ctx, requests.join(standing.select(_LOAD), _LOAD, "left_semi"))

    def write(target: str) -> None:
        batch = loaded_rows(files, files.declared[target], standing.where(F.col("target_table") == target))
        names = files.declared[target].column_names
        if verify:
            batch = files.store("batch", batch)
            expected = fingerprint_value(batch if anew[target] else warehouse.read(target).unionByName(batch), names, names)
        warehouse.insert(target, batch, overwrite=anew[target])
        if verify and fingerprint_value(warehouse.read(target), names, names) != expected:
            raise VerificationFailed(f"{target!r} differs from its loads")

    _in_parallel(write, list(anew))
    files.drop()
    return log.select(_LOAD, "status", "rows_written")


def load_table(ctx: LoadContext, requests: DataFrame, load_id: int, start: _dt.datetime | None = None) -> DataFrame:
    """Run the one request ``load_id``; returns its outcome row."""
    return run_load_requests(ctx, requests.where(F.col(_LOAD) == F.lit(load_id)), start)


def request_row(requests: DataFrame, load_id: int):
    rows = requests.where(F.col(_LOAD) == F.lit(load_id)).limit(1).collect()
    if not rows:
        raise LookupError(f"no load request {load_id}")
    return rows[0]


__all__ = ["LoadContext", "run_load_requests", "load_table", "load_path", "request_row", "OUTCOME_SCHEMA"]


def load_path(
    spark: SparkSession,
    warehouse: Warehouse,
    target: str,
    path: str,
    with_header: bool | None = None,
    options=None,
    snapshot_column: str | None = None,
    snapshot_id: str | None = None,
    mode: str = "append",
    exclude: Sequence[str] = (),
    num_partitions: int | None = None,
):
    """Load CSV files on storage (a file or a folder) into an existing destination.

    The destination's declared column order (less ``exclude``) is the read schema; the
    destination must exist under exactly that name, or nothing is read.  With a
    :class:`loadcheck.warehouse.CatalogTables`, any table of the catalog can be the
    destination.  Returns the
    write outcome (:class:`loadcheck.warehouse.WriteOutcome`).
    """
    from loadcheck.operators.columns import stamp_snapshot
    from loadcheck.warehouse import WriteOutcome

    if not warehouse.exists(target):
        return WriteOutcome(MISSING_TARGET, detail=f"destination {target!r} does not exist")
    columns = [c for c in warehouse.columns(target) if c not in set(exclude)]
    table = warehouse.read(target)
    schema = T.StructType([T.StructField(c, table.schema[c].dataType, True) for c in columns])
    dialect = resolve_dialect(with_header, options)
    read = csvread.read_csv_files(spark, path, schema, dialect, num_partitions)
    if dialect.mode == FAILFAST:
        try:
            batch = read.rows()
        except csvread.MalformedCsv as error:
            return WriteOutcome(FAILED, detail=str(error))
    else:
        batch = read.rows()
    if snapshot_column:
        batch = stamp_snapshot(batch, snapshot_id or generate_snapshot_id(), snapshot_column)
    return warehouse.write(target, batch, mode)
