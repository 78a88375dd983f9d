"""What to do after a queue of loads: explain the requests that failed, and load what is missing."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcheck.functions.text import quote_name
from loadcheck.operators.ordering import numbered
from loadcheck.plans.load import LoadContext, RequestedFiles, known_requests, request_faults, request_sources
from loadcheck.sources import csvread, sniff
from loadcheck.sources.declarations import lookup_all
from loadcheck.sources.options import FAILFAST, CsvDialect
from loadcheck.warehouse import FAILED, MISSING_TARGET, REJECTED, required_nulls


def explain_failures(ctx: LoadContext, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Why each request that did not load failed: ``load_id, cause, column_name, n_records,
    first_file, first_line``.

    Causes in the request itself: ``missing_target``; else all of ``write_mode``,
    ``partition_columns``, ``num_partitions``, ``source_path`` and ``target_exists`` that apply.
    Only a request without any is explained by its records: ``malformed`` (under FAILFAST), or
    ``required_null`` for each required column that lacks values.  ``n_records`` counts them, and
    the first one is named by file and line.  Only these requests' files are parsed again.
    """
    unloaded = outcomes.where(F.col("status").isin(MISSING_TARGET, FAILED, REJECTED)).select("load_id", "status")
    known = known_requests(ctx, requests, None).join(unloaded, "load_id")
    found = request_sources(ctx.lines, known, ["load_id"]).select("load_id").distinct().withColumn("_found", F.lit(True))
    faults = request_faults(ctx) | {"source_path": F.col("_found").isNull()}
    causes = F.array_compact(F.array(*[F.when(applies, F.lit(cause)) for cause, applies in faults.items()]))
    causes = F.when(F.col("status") == MISSING_TARGET, F.array(F.lit(MISSING_TARGET))).otherwise(causes)
    known = known.join(found, "load_id", "left").withColumn("_causes", causes)
    in_request = known.select("load_id", F.explode("_causes").alias("cause"))

    files = RequestedFiles(ctx, known.where(F.size("_causes") == 0).drop("_causes", "_found"))
    strict = files.sources.where(F.col("_lc_csv_mode") == FAILFAST).select("load_id").distinct()
    counts = files.counts().join(unloaded, "load_id").join(strict.withColumn("_strict", F.lit(True)), "load_id", "left")
    malformed = counts.where("status = 'failed' and _strict and bad").select("*", F.lit("malformed").alias("cause"), F.lit(None).cast("string").alias("column_name"))
    lacking = counts.where("status = 'rejected' and kept").select("*", F.lit("required_null").alias("cause"), F.explode("missing").alias("column_name"))
    first = F.min(F.struct("file_name", "line_no"))
    in_records = malformed.unionByName(lacking).groupBy("load_id", "cause", "column_name").agg(F.sum("n").alias("n_records"), first.alias("first"))
    in_records = in_records.select(
        "load_id", "cause", "column_name", "n_records",
        F.col("first.file_name").alias("first_file"), F.col("first.line_no").cast("int").alias("first_line"),
    )
    report = f"loadcheck_runs.failures_{uuid.uuid4().hex[:12]}"
    ctx.warehouse.create_from(report, in_request.unionByName(in_records, allowMissingColumns=True))
    files.drop()
    columns = ["load_id", "cause", "column_name", "n_records", "first_file", "first_line"]
    return ctx.warehouse.read(report).select(columns)


def _names_columns(text: Column, sep: str, names: list[str]) -> Column:
    """Whether a line is a header: the names of all columns, in any order and case."""
    fields = F.split(F.lower(F.regexp_replace(text, "^\\ufeff", "")), f"\\Q{sep}\\E")
    return F.array_sort(fields) == F.lit(sorted(n.lower() for n in names))


def backfill_files(
    ctx: LoadContext, missing: DataFrame, targets: Mapping[str, str], quarantine: str, stamp_column: str = "snapshot_id"
) -> DataFrame:
    """Load landed files (``feed, file_name``) with their feeds' true separators and headers.

    ``targets`` maps beginnings of feed names to destinations; of several that fit, the longest
    counts.  Each file gets a load id of its own.  Records that don't fit the destination go to the
    ``quarantine`` table with their file and reason, all others are appended.  Returns ``feed,
    file_name, target_table, n_loaded, n_quarantined``.
    """
    spark, warehouse, run = ctx.spark, ctx.warehouse, uuid.uuid4().hex[:12]
    declared = lookup_all(ctx.declarations)
    start = int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1000)
    moment = F.timestamp_millis(F.lit(start) + F.col("position"))
    stamp = F.date_format(F.convert_timezone(None, F.lit("UTC"), moment.cast("timestamp_ntz")), "yyyyMMddHHmmssSSS")
    target = F.lit(None).cast("string")
    for prefix in sorted(targets, key=len):
        target = F.when(F.col("feed").startswith(prefix), F.lit(targets[prefix])).otherwise(target)
    files = numbered(missing.select("feed", "file_name").distinct(), ["feed", "file_name"])
    files_name = f"loadcheck_runs.backfill_{run}"
    warehouse.create_from(files_name, files.select("feed", "file_name", target.alias("target_table"), stamp.alias("_lc_stamp")).where("target_table is not null"))
    files = warehouse.read(files_name)

    batches: dict[str, str] = {}
    for i, name in enumerate(sorted({r.target_table for r in files.select("target_table").distinct().collect()})):
        schema = declared[name].schema([stamp_column])
        own = files.where(F.col("target_table") == name)
        dialects = sniff.feed_dialects(ctx.lines.join(own.select("feed").distinct(), "feed", "left_semi"), schema.fieldNames())
        parts = []
        for sep in sniff.SEPARATORS:
            feeds = own.join(dialects.where(F.col("sep") == sep).select("feed"), "feed", "left_semi").drop("target_table")
            lines = ctx.lines.select("feed", "file_name", "line_no", "line").join(feeds, ["feed", "file_name"])
            dialect = CsvDialect(sep=sep, multiline=True)
            records = csvread.landed_records(lines, dialect, ["_lc_stamp"], mark_first=True)
            records = records.where(~(F.col(csvread.FIRST) & _names_columns(F.col("text"), sep, schema.fieldNames())))
            parsed = csvread.parse_records(records, schema, dialect, ["_lc_stamp"]).withColumn(stamp_column, F.col("_lc_stamp"))
            lacking = F.when(required_nulls(parsed, declared[name].required) == 1, F.lit("required_null"))
            reason = F.coalesce(csvread.reason(parsed), lacking).alias("_lc_reason")
            source = [F.col(csvread.FEED).alias("_lc_source"), F.col(csvread.FILE).alias("_lc_name"), F.col(csvread.RECORD).alias("_lc_text")]
            parts.append(parsed.select(*source, reason, *map(quote_name, declared[name].column_names)))
        batches[name] = f"loadcheck_runs.backfill_{run}_{i}"
        warehouse.create_from(batches[name], reduce(DataFrame.unionByName, parts))

    if not warehouse.exists(quarantine):
        warehouse.create_from(quarantine, spark.createDataFrame([], "source_file STRING, record STRING, reason STRING"))
    counts = [spark.createDataFrame([], "feed STRING, file_name STRING, good LONG, bad LONG")]
    for name, batch in batches.items():
        rows = warehouse.read(batch)
        bad = rows.where("_lc_reason is not null")
        path = F.concat_ws("/", "_lc_source", "_lc_name").alias("source_file")
        warehouse.insert(quarantine, bad.select(path, F.col("_lc_text").alias("record"), F.col("_lc_reason").alias("reason")))
        warehouse.insert(name, rows.where("_lc_reason is null").select(*map(quote_name, declared[name].column_names)))
        tally = [F.count_if(F.col("_lc_reason").isNull()).alias("good"), F.count_if(F.col("_lc_reason").isNotNull()).alias("bad")]
        counts.append(rows.groupBy(F.col("_lc_source").alias("feed"), F.col("_lc_name").alias("file_name")).agg(*tally))
    report = files.join(reduce(DataFrame.unionByName, counts), ["feed", "file_name"], "left").select(
        "feed", "file_name", "target_table",
        F.coalesce("good", F.lit(0)).cast("long").alias("n_loaded"), F.coalesce("bad", F.lit(0)).cast("long").alias("n_quarantined"),
    )
    report_name = f"loadcheck_runs.backfilled_{run}"
    warehouse.create_from(report_name, report)
    for name in [files_name, *batches.values()]:
        warehouse.drop(name)
    return warehouse.read(report_name)
