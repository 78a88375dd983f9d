"""Write jobs on destinations: guarded per-file loads, reloads, quarantine, verified loads.

All of them go through :class:`loadcheck.warehouse.Warehouse`, so batches bind to
destination columns by name, keep the declared schema, and are checked whole for nulls in
required columns before any row is stored.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcheck.functions.text import quote_name
from loadcheck.operators.columns import stamp_snapshot
from loadcheck.operators.entries import one_copy_of_each
from loadcheck.operators.fingerprint import fingerprint
from loadcheck.plans import verify
from loadcheck.plans.load import LoadContext, request_row, run_load_requests
from loadcheck.sources import contents, csvread, sniff
from loadcheck.sources.declarations import lookup
from loadcheck.sources.options import DROPMALFORMED, FAILFAST, CsvDialect, resolve_dialect
from loadcheck.warehouse import FAILED, LOADED, REJECTED, Warehouse, required_nulls

CONTENTS_REPORT_SCHEMA = "file_id BIGINT, file_name STRING, accepted BOOLEAN, rows_written BIGINT, null_required BIGINT"


def file_name() -> F.Column:
    """The landed file name of a parsed record, for per-file stamps."""
    return F.col(csvread.FILE)


def load_files_guarded(
    ctx: LoadContext,
    feed: str,
    dialect: CsvDialect,
    target: str,
    stamp: F.Column,
    stamp_column: str = "snapshot_id",
) -> DataFrame:
    """Load every file of ``feed`` as its own batch into ``target``.

    A batch is the file's rows, with ``stamp_column`` set to ``stamp`` (an expression that
    may use :func:`file_name`).  A batch with a null in a required column is rejected
    whole.  Two jobs: the per-file report (rows, rows breaking a required column) is
    written to a report table first, then one append takes the rows of the accepted
    files only, so no row of a rejected batch is ever stored.  Returns one row per file:
    file_name, accepted, rows_written, null_required.
    """
    warehouse = ctx.warehouse
    declaration = lookup(ctx.declarations, target)
    if declaration is None or not warehouse.exists(target):
        raise LookupError(f"destination {target!r} does not exist")
    schema = declaration.schema([stamp_column])
    selected = csvread.select_source(ctx.lines, feed + "/")
    parsed = csvread.read_landed(selected, schema, dialect).kept()
    batch = parsed.withColumn("_lc_file", file_name()).withColumn(stamp_column, stamp.cast("string"))
    flagged = batch.withColumn("_lc_null", required_nulls(batch, declaration.required))
    per_file = flagged.groupBy("_lc_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_lc_null").cast("long").alias("z")
    )
    files = sniff.files_of(selected).select(F.col("file_name").alias("_lc_file"))
    report = files.join(per_file, "_lc_file", "left").select(
        F.col("_lc_file").alias("file_name"),
        (F.coalesce(F.col("z"), F.lit(0)) == 0).alias("accepted"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("z"), F.lit(0)).cast("long").alias("null_required"),
    )
    report_name = f"loadcheck_runs.guard_{uuid.uuid4().hex[:12]}"
    warehouse.create_from(report_name, report)
    stored_report = warehouse.read(report_name)
    accepted = stored_report.where(F.col("accepted")).select(F.col("file_name").alias("_lc_file"))
    rows = batch.join(accepted, "_lc_file", "left_semi").select(
        *[quote_name(c) for c in declaration.column_names if c in batch.columns]
    )
    warehouse.insert(target, rows)
    return stored_report.select(
        "file_name",
        "accepted",
        F.when(F.col("accepted"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("rows_written"),
        "null_required",
    )


def load_contents(ctx: LoadContext, files: DataFrame, target: str, stamp_column: str = "snapshot_id") -> DataFrame:
    """Load CSV files kept as bytes (``file_id, file_name, content`` in Base64, ``csv_options,
    snapshot_id``) into ``target``, each read with its own options and stamped with its own id.

    Each file is one batch: with a null in a required column anywhere, or with a malformed record
    under FAILFAST, none of its rows is stored.  Files that share their options are read together.
    Their rows are written aside once; that table decides which files are accepted, and one append
    takes the rows of these.  Returns ``file_id, file_name, accepted, rows_written, null_required``.
    """
    warehouse = ctx.warehouse
    declaration = lookup(ctx.declarations, target)
    if declaration is None or not warehouse.exists(target):
        raise LookupError(f"destination {target!r} does not exist")
    schema = declaration.schema([stamp_column])
    carry = ["file_id", "_lc_stamp"]
    files = files.withColumn("_lc_options", F.to_json("csv_options")).withColumn("_lc_stamp", F.col("snapshot_id"))
    groups: dict[CsvDialect, list[str]] = {}
    # Options are few: senders keep theirs from file to file.
    for r in files.select("_lc_options", "csv_options").dropDuplicates(["_lc_options"]).collect():
        groups.setdefault(resolve_dialect(None, r.csv_options), []).append(r._lc_options)
    run = f"loadcheck_runs.contents_{uuid.uuid4().hex[:12]}"
    batches = []
    for dialect, options in groups.items():
        own = files.where(F.col("_lc_options").isin(options))
        lines = contents.file_lines(own, F.unbase64("content"), F.col("file_name"), dialect.encoding, carry)
        parsed = csvread.parse_records(csvread.landed_records(lines, dialect, carry), schema, dialect, carry)
        bad = csvread.malformed(parsed)
        if dialect.mode == DROPMALFORMED:
            parsed = parsed.where(~bad)
        batch = parsed.withColumn(stamp_column, F.col("_lc_stamp"))
        failed = bad if dialect.mode == FAILFAST else F.lit(False)
        columns = [F.col(quote_name(c)) for c in declaration.column_names]
        flags = [required_nulls(batch, declaration.required).alias("_lc_null"), failed.cast("int").alias("_lc_failed")]
        batches.append(batch.select(F.col("file_id").alias("_lc_file"), *flags, *columns))
    if not batches:
        return ctx.spark.createDataFrame([], CONTENTS_REPORT_SCHEMA)
    warehouse.create_from(run, functools.reduce(DataFrame.unionByName, batches))
    rows = warehouse.read(run)
    counts = rows.groupBy("_lc_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_lc_null").alias("z"), F.max("_lc_failed").alias("failed")
    )
    known = files.select("file_id", "file_name").join(counts, F.col("file_id") == F.col("_lc_file"), "left")
    accepted = (F.coalesce("z", F.lit(0)) == 0) & (F.coalesce("failed", F.lit(0)) == 0)
    report = known.select(
        "file_id",
        "file_name",
        accepted.alias("accepted"),
        F.when(accepted, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("rows_written"),
        F.coalesce("z", F.lit(0)).cast("long").alias("null_required"),
    )
    report_name = f"{run}_report"
    warehouse.create_from(report_name, report)
    report = warehouse.read(report_name)
    taken = report.where("accepted").select(F.col("file_id").alias("_lc_file"))
    warehouse.insert(target, rows.join(taken, "_lc_file", "left_semi").select(*map(quote_name, declaration.column_names)))
    warehouse.drop(run)
    return report


def write_all(warehouse: Warehouse, target: str, batch: DataFrame, mode: str = "append") -> DataFrame:
    """Write one batch with a save mode, then read the destination back in declared order.

    The outcome (loaded, ignored, rejected, failed) shows in the rows read back; a
    destination that does not exist afterwards is an error.
    """
    outcome = warehouse.write(target, batch, mode)
    if not warehouse.exists(target):
        raise LookupError(f"destination {target!r} does not exist: {outcome.status} {outcome.detail}")
    return warehouse.read(target)


def create_fill_drop_fill(warehouse: Warehouse, declarations: DataFrame, target: str, rows: DataFrame) -> DataFrame:
    """Create ``target`` from its declaration, append ``rows``, drop it, create it again and
    append ``rows`` once more; returns the final rows."""
    declaration = lookup(declarations, target)
    if declaration is None:
        raise LookupError(f"destination {target!r} is not declared")
    for step in range(2):
        warehouse.create(declaration)
        outcome = warehouse.write(target, rows, "append")
        if outcome.status != LOADED:
            raise RuntimeError(f"append was {outcome.status}: {outcome.detail}")
        if step == 0:
            warehouse.drop(target)
    return warehouse.read(target)


def reload_snapshot(
    ctx: LoadContext, target: str, batch: DataFrame, snapshot_id: str, runs: int = 1, column: str = "snapshot_id"
) -> DataFrame:
    """Replace the rows of one load id with the batch stamped with it, ``runs`` times."""
    stamped = stamp_snapshot(batch, snapshot_id, column)
    for _ in range(runs):
        ctx.warehouse.replace_rows(target, stamped, column, snapshot_id)
    return ctx.warehouse.read(target)


def repair_double_loads(warehouse: Warehouse, target: str, keys: Sequence[str] = ("snapshot_id", "entry_id")) -> DataFrame:
    """Leave one copy of each entry of a load in ``target``; returns its rows afterwards.

    The repaired rows take the destination's place at once, so a stop leaves it as it was or
    fully repaired, and repairing again changes nothing.
    """
    warehouse.exchange(target, one_copy_of_each(warehouse.read(target), keys))
    return warehouse.read(target)


QUARANTINE_SCHEMA = "source_file STRING, record STRING, reason STRING"


def load_with_quarantine(ctx: LoadContext, requests: DataFrame, load_id: int, quarantine: str) -> DataFrame:
    """Load one request keeping good rows; bad records go to the ``quarantine`` table.

    A record is bad for the first of: a field count other than the read schema's
    (``field_count``), a non-empty field that does not fit its type (``bad_value``), a null
    in a required column after stamping (``required_null``).  Bad records neither load nor
    reject the batch.  Returns the quarantine table's rows: source_file, record, reason.
    """
    from loadcheck.functions.snapshot import generate_snapshot_id

    r = request_row(requests, load_id)
    warehouse = ctx.warehouse
    declaration = lookup(ctx.declarations, r.target_table)
    if declaration is None or not warehouse.exists(r.target_table):
        raise LookupError(f"destination {r.target_table!r} does not exist")
    dialect = resolve_dialect(r.with_header, r.csv_options)
    schema = declaration.schema(r.exclude_columns or [])
    read = csvread.read_landed_source(ctx.lines, r.source_path, schema, dialect)
    rows = read.frame
    if r.snapshot_column:
        rows = rows.withColumn(r.snapshot_column, F.lit(r.snapshot_id or generate_snapshot_id()))
    null_required = required_nulls(rows, declaration.required) == 1
    reason = F.coalesce(csvread.reason(rows), F.when(null_required, F.lit("required_null")))
    flagged = rows.withColumn("_lc_reason", reason)
    bad = flagged.where(F.col("_lc_reason").isNotNull()).select(
        F.concat_ws("/", F.col(csvread.FEED), F.col(csvread.FILE)).alias("source_file"),
        F.col(csvread.RECORD).alias("record"),
        F.col("_lc_reason").alias("reason"),
    )
    if not warehouse.exists(quarantine):
        warehouse.create_from(quarantine, ctx.spark.createDataFrame([], QUARANTINE_SCHEMA))
    warehouse.insert(quarantine, bad)
    good = flagged.where(F.col("_lc_reason").isNull()).select(
        *[quote_name(c) for c in declaration.column_names if c in flagged.columns]
    )
    warehouse.insert(r.target_table, good)
    return warehouse.read(quarantine)


LOAD_AND_VERIFY_SCHEMA = (
    "load_id BIGINT, load_status STRING, rows_written BIGINT, actual INT, expected INT, matches BOOLEAN"
)


def load_and_verify(ctx: LoadContext, requests: DataFrame, expectations: DataFrame, load_id: int) -> DataFrame:
    """Load one request, then verify its whole destination against the request's expectation.

    The expectation's column lists are checked against the destination's declared columns
    first (case ignored); if either is empty or names an unknown column, nothing is written
    and the load is ``failed``.  A mismatch leaves the load in place.
    """
    spark = ctx.spark
    r = request_row(requests, load_id)
    e_rows = expectations.where(F.col("expectation_id") == F.lit(r.expectation_id)).collect()
    declaration = lookup(ctx.declarations, r.target_table)
    expected = e_rows[0].data_frame_hash if e_rows else None
    if not e_rows or declaration is None or not verify.columns_check(
        declaration.column_names, e_rows[0].columns_order or [], e_rows[0].order_by_columns or []
    ):
        status = "missing_target" if declaration is None else FAILED
        return spark.createDataFrame([(int(load_id), status, 0, None, expected, None)], LOAD_AND_VERIFY_SCHEMA)
    outcome = run_load_requests(ctx, requests.where(F.col("load_id") == F.lit(load_id))).collect()[0]
    own = expectations.withColumn("target_table", F.lit(r.target_table))
    result = verify.verify_table(spark, own, r.expectation_id, _resolver(ctx.warehouse)).collect()[0]
    return spark.createDataFrame(
        [(int(load_id), outcome.status, int(outcome.rows_written), result.actual, result.expected, result.matches)],
        LOAD_AND_VERIFY_SCHEMA,
    )


def _resolver(warehouse: Warehouse):
    def resolve(name: str):
        return warehouse.read(name) if warehouse.exists(name) else None

    return resolve


VERIFY_SOURCE_SCHEMA = "source_fingerprint INT, table_fingerprint INT, matches BOOLEAN"


def verify_load_against_source(
    ctx: LoadContext, target: str, batch: DataFrame, snapshot_id: str, columns: Sequence[str], column: str = "snapshot_id"
) -> DataFrame:
    """Append the stamped batch, then compare its fingerprint with that of the stored rows
    of its load id, read back from the destination."""
    stamped = stamp_snapshot(batch, snapshot_id, column)
    source = fingerprint(stamped, columns, columns).collect()[0][0]
    outcome = ctx.warehouse.write(target, stamped, "append")
    if outcome.status != LOADED:
        raise RuntimeError(f"append was {outcome.status}")
    stored = ctx.warehouse.read(target).where(F.col(quote_name(column)) == F.lit(snapshot_id))
    table = fingerprint(stored, columns, columns).collect()[0][0]
    return ctx.spark.createDataFrame([(source, table, source == table)], VERIFY_SOURCE_SCHEMA)


__all__ = [
    "load_files_guarded",
    "load_contents",
    "write_all",
    "create_fill_drop_fill",
    "reload_snapshot",
    "load_with_quarantine",
    "load_and_verify",
    "verify_load_against_source",
    "REJECTED",
]
