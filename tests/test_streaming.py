"""Streaming loads: exactly once across stops, and per-load fingerprints kept current."""

import os
import uuid

from pyspark.sql import functions as F

from loadcheck.operators.fingerprint import fingerprint
from loadcheck.plans import writes
from loadcheck.plans.dataset import LEDGER, PARTY, Dataset
from loadcheck.sources.declarations import lookup
from loadcheck.sources.options import CsvDialect
from loadcheck.streaming import fingerprints, landing
from loadcheck.warehouse import Warehouse
from tests.test_load import staged


def stage_feed(lines, feed, folder):
    """Each landed file as its own Parquet file of lines: the stream's landing folder."""
    lines.where(F.col("feed") == feed).write.partitionBy("file_name").parquet(folder)
    return folder


def test_restarted_stream_writes_each_file_once(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ctx, ds = staged(spark, folder, os.path.join(scratch_dir, "wh"))
    feed = ds.busiest_feed("finance/ledger")
    source = stage_feed(ds.lines, feed, os.path.join(scratch_dir, "landing"))
    before = ctx.warehouse.read(LEDGER).count()
    progress = os.path.join(scratch_dir, "progress")
    first = landing.run_feed_stream(ctx, source, ds.dialect(feed), LEDGER, progress, max_batches=1, files_per_batch=1)
    rest = landing.run_feed_stream(ctx, source, ds.dialect(feed), LEDGER, progress, files_per_batch=2)
    log = first + rest
    # The stopped batch is replayed after the restart and recognised as written.
    assert [e["status"] for e in rest][:1] == ["already_written"]
    loaded = sum(e["rows"] for e in log if e["status"] == "loaded")
    assert ctx.warehouse.read(LEDGER).count() == before + loaded
    n_files = ds.lines.where(F.col("feed") == feed).select("file_name").distinct().count()
    assert len({e["snapshot_id"] for e in log}) == n_files
    # The same files loaded as guarded batch loads accept the same rows.
    other, _ = staged(spark, folder, os.path.join(scratch_dir, "wh2"))
    report = writes.load_files_guarded(other, feed, ds.dialect(feed), LEDGER, writes.file_name()).collect()
    assert loaded == sum(r.rows_written for r in report)


def test_replay_replaces_a_half_written_load_and_spares_others(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ctx, ds = staged(spark, folder, os.path.join(scratch_dir, "wh"))
    declaration = lookup(ds.declarations, PARTY)
    schema = declaration.schema(["snapshot_id"])
    # Made-up landing files whose rows are all accepted.
    line = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(len(schema))), lambda i: F.lit("")), "|")
    lines = spark.range(0, 60, 1, 1).select(
        F.col("id").alias("line_id"), F.lit("made/up").alias("feed"), F.concat(F.lit("f"), F.col("id") % 3).alias("file_name"),
        (F.floor(F.col("id") / 3) + 1).cast("int").alias("line_no"), F.concat(F.col("id").cast("string"), line).alias("line"),
        F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00")).alias("arrived_at"),
    )
    source = stage_feed(lines, "made/up", os.path.join(scratch_dir, "landing"))
    dialect, progress = CsvDialect(sep="|"), os.path.join(scratch_dir, "progress")
    before = ctx.warehouse.read(PARTY).count()
    first = landing.run_feed_stream(ctx, source, dialect, PARTY, progress, max_batches=1, files_per_batch=1)
    stored = ctx.warehouse.read(PARTY)
    own = F.col("snapshot_id") == first[0]["snapshot_id"]
    assert stored.where(own).count() == 20
    # Take away a part of the load, as a stop in the middle of a commit leaves it.
    ctx.warehouse.exchange(PARTY, stored.where(~F.coalesce(own, F.lit(False))).union(stored.where(own).limit(7)))
    rest = landing.run_feed_stream(ctx, source, dialect, PARTY, progress, files_per_batch=1)
    assert [e["status"] for e in rest] == ["loaded"] * 3
    after = ctx.warehouse.read(PARTY)
    assert after.count() == before + 60
    ids = [e["snapshot_id"] for e in rest]
    assert [r[0] for r in after.where(F.col("snapshot_id").isin(ids)).groupBy("snapshot_id").count().select("count").collect()] == [20] * 3


def test_many_small_files_share_a_batch(spark, data_dir, scratch_dir):
    ctx, ds = staged(spark, os.path.join(data_dir, "sf0.001"), os.path.join(scratch_dir, "wh"))
    # Made-up landing files of one line each.
    lines = spark.range(0, 40, 1, 1).select(
        F.col("id").alias("line_id"), F.lit("made/up").alias("feed"), F.concat(F.lit("f"), F.col("id")).alias("file_name"),
        F.lit(1).alias("line_no"), F.concat(F.col("id").cast("string"), F.lit("|a title|a ref")).alias("line"),
        F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00")).alias("arrived_at"),
    )
    source = stage_feed(lines, "made/up", os.path.join(scratch_dir, "landing"))
    before = ctx.warehouse.read(PARTY).count()
    log = landing.run_feed_stream(ctx, source, CsvDialect(sep="|"), PARTY, os.path.join(scratch_dir, "progress"))
    assert {e["batch_id"] for e in log} == {0}
    stored = {r.id: r.snapshot_id for r in ctx.warehouse.read(PARTY).where("title = 'a title'").collect()}
    assert stored == {e["file_name"][1:]: e["snapshot_id"] for e in log} and len(set(stored.values())) == 40
    assert ctx.warehouse.read(PARTY).count() == before + 40


def test_stream_fingerprints_equal_batch(spark, data_dir, scratch_dir):
    ledger = Dataset(spark, os.path.join(data_dir, "sf0.001")).table("ledger_entries")
    source = os.path.join(scratch_dir, "appends")
    ledger.union(ledger.limit(40)).repartition(3, F.xxhash64(*ledger.columns)).write.parquet(source)
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"), namespace=f"t{uuid.uuid4().hex[:8]}")
    streamed = fingerprints.run_fingerprint_stream(spark, warehouse, source, os.path.join(scratch_dir, "p"))
    want = fingerprint(spark.read.parquet(source), by=["snapshot_id"])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, want.collect()))


def test_a_batch_reads_only_the_blocks_that_it_touches(spark, scratch_dir, monkeypatch):
    # Made up for the test: loads of many blocks, one without an id, rows without a number.
    rows = [(None if i % 50 == 0 else i * 37 - 9000, f"t{i % 9}", [None, "a", "b"][i % 3]) for i in range(900)]
    source, progress = os.path.join(scratch_dir, "appends"), os.path.join(scratch_dir, "p")
    kind = "n long, title string, snapshot_id string"
    spark.createDataFrame(rows, kind).coalesce(1).write.parquet(source)
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"), namespace=f"t{uuid.uuid4().hex[:8]}")
    fingerprints.run_fingerprint_stream(spark, warehouse, source, progress)

    read = []
    summarize = fingerprints.block_summaries
    monkeypatch.setattr(fingerprints, "block_summaries", lambda df, *args: read.append(df.count()) or summarize(df, *args))
    spark.createDataFrame([(-5, "new", "a"), (-5, "new", "a")], kind).coalesce(1).write.mode("append").parquet(source)
    streamed = fingerprints.run_fingerprint_stream(spark, warehouse, source, progress)
    block = [r for r in rows if r[2] == "a" and r[0] is not None and -4096 <= r[0] < 0]
    assert read == [len(block) + 2]
    want = fingerprint(spark.read.parquet(source), by=["snapshot_id"])
    assert set(map(tuple, streamed.collect())) == set(map(tuple, want.collect()))


def test_listing_a_landing_folder_takes_no_task_for_each_file(spark, data_dir, scratch_dir):
    ctx, _ = staged(spark, os.path.join(data_dir, "sf0.001"), os.path.join(scratch_dir, "wh"))
    most = 2 * spark.sparkContext.defaultParallelism
    # Made-up landing files with one row each.
    lines = spark.range(most + 40).select(
        F.col("id").alias("line_id"), F.lit("made/up").alias("feed"), F.concat(F.lit("f"), "id").alias("file_name"),
        F.lit(1).alias("line_no"), F.concat("id", F.lit("|a|b")).alias("line"),
        F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00")).alias("arrived_at"),
    )
    source = stage_feed(lines.coalesce(1), "made/up", os.path.join(scratch_dir, "landing"))
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "listing")
    try:
        log = landing.run_feed_stream(ctx, source, CsvDialect(sep="|"), PARTY, os.path.join(scratch_dir, "progress"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(log) == most + 40 and {e["status"] for e in log} == {"loaded"}
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) <= most
    assert spark.conf.get(landing.LISTING_TASKS) != str(most)
