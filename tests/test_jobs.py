"""Load ids, dialect sniffing, quarantine, load-then-verify, create/drop, party loads."""

import datetime as dt
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from loadcheck.functions.snapshot import generate_snapshot_id
from loadcheck.operators.columns import drop_columns, select_columns, stamp_snapshot
from loadcheck.plans import writes
from loadcheck.plans.dataset import LEDGER, PARTY, Dataset
from loadcheck.sources import sniff
from tests.test_load import staged


def test_generated_snapshot_ids():
    start = dt.datetime(2026, 3, 14, 9, 12, 33, 517000, tzinfo=dt.timezone.utc)
    assert generate_snapshot_id(start) == "20260314091233517"
    assert generate_snapshot_id(start, "987") == "20260314091233987"
    assert re.fullmatch(r"[0-9]{17}", generate_snapshot_id())
    with pytest.raises(ValueError):
        generate_snapshot_id(start, "98")


def test_stamp_replaces_and_drop_select_names(spark):
    df = spark.createDataFrame([("1", "old")], "id string, snapshot_id string")
    stamped = stamp_snapshot(df, "rerun-20260314 ")
    assert stamped.columns == ["id", "snapshot_id"] and stamped.first().snapshot_id == "rerun-20260314 "
    wide = spark.createDataFrame([(1, 2, 3)], "a int, B int, c int")
    assert drop_columns(wide, ["b", "zz", "c"]).columns == ["a", "B"]
    assert select_columns(wide, ["C", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        select_columns(wide, ["nope"])
    with pytest.raises(ValueError):
        select_columns(wide, [])


def test_sniffed_dialects(spark):
    rows = [
        ("a/x", "f1", 1, "\ufeffID;TITLE;REF\r"),
        ("a/x", "f1", 2, "1;t;r\r"),
        ("a/y", "f2", 1, "7|t|r"),
        ("a/y", "f2", 2, "8|u, v|s"),
    ]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")
    got = {r.feed: (r.sep, r.header) for r in sniff.feed_dialects(lines, ["id", "title", "ref"]).collect()}
    assert got == {"a/x": (";", True), "a/y": ("|", False)}


def test_misleading_first_lines_do_not_decide_the_separator(spark):
    # Made up for the test: each file begins with notes that split at commas.
    rows = [("a/z", f, n, "note,one,two" if n <= 30 else f"{n};t;r") for f in ("f1", "f2") for n in range(1, 90)]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")
    assert sniff.dialect_of(lines, "a/z", ["id", "title", "ref"]).sep == ";"


def test_quarantine_reasons_and_good_rows(spark, data_dir, scratch_dir):
    ctx, ds = staged(spark, os.path.join(data_dir, "sf0.001"), scratch_dir)
    requests = ds.table("load_requests")
    row = (
        requests.where((F.col("target_table") == LEDGER) & F.col("snapshot_id").isNotNull())
        .orderBy("requested_at", "load_id")
        .first()
    )
    before = ctx.warehouse.read(LEDGER).count()
    bad = writes.load_with_quarantine(ctx, requests, row.load_id, f"finance.quarantine_{uuid.uuid4().hex[:6]}").collect()
    assert {r.reason for r in bad} <= {"field_count", "bad_value", "required_null"}
    added = ctx.warehouse.read(LEDGER).count() - before
    stored = ctx.warehouse.read(LEDGER).where(F.col("snapshot_id") == row.snapshot_id)
    assert added >= 0 and stored.where(F.col("entry_id").isNull()).count() == 0


def test_load_and_verify_checks_columns_before_writing(spark, data_dir, scratch_dir):
    ctx, ds = staged(spark, os.path.join(data_dir, "sf0.001"), scratch_dir)
    requests = ds.table("load_requests").limit(1).withColumn("expectation_id", F.lit(999).cast("long"))
    requests = requests.withColumn("target_table", F.lit(PARTY)).withColumn("write_mode", F.lit("append"))
    bad_expectation = spark.createDataFrame(
        [(999, PARTY, 0, ["id"], ["id", "no_such_column"])],
        "expectation_id long, target_table string, data_frame_hash int, order_by_columns array<string>, columns_order array<string>",
    )
    before = ctx.warehouse.read(PARTY).count()
    load_id = requests.first().load_id
    out = writes.load_and_verify(ctx, requests, bad_expectation, load_id).first()
    assert out.load_status == "failed" and out.actual is None and out.matches is None
    assert ctx.warehouse.read(PARTY).count() == before


def test_create_fill_drop_fill_keeps_one_copy(spark, data_dir, scratch_dir):
    ctx, ds = staged(spark, os.path.join(data_dir, "sf0.001"), scratch_dir)
    ctx.warehouse.drop(PARTY)
    rows = ds.table("party_records")
    out = writes.create_fill_drop_fill(ctx.warehouse, ds.declarations, PARTY, rows)
    assert out.count() == rows.count()
    assert out.columns == ["id", "title", "ref", "snapshot_id"]
    assert ctx.warehouse.required(PARTY) == ["snapshot_id"]


def test_verify_load_against_source(spark, data_dir, scratch_dir):
    ctx, ds = staged(spark, os.path.join(data_dir, "sf0.001"), scratch_dir)
    feed, name = ds.largest_file("registry/party/")
    from loadcheck.sources import csvread

    batch = csvread.read_landed_source(ds.lines, f"{feed}/{name}", ds.read_schema(PARTY), ds.dialect(feed)).rows()
    out = writes.verify_load_against_source(ctx, PARTY, batch, "check-0001", ["id", "title", "ref", "snapshot_id"]).first()
    assert out.matches is True
    empty = batch.limit(0)
    out = writes.verify_load_against_source(ctx, PARTY, empty, "check-0002", ["id", "title", "ref", "snapshot_id"]).first()
    assert out.matches is True and out.source_fingerprint == out.table_fingerprint


def test_landing_reports(spark):
    import datetime as dt

    from loadcheck.plans.landing import landing_feeds, resent_files

    day = dt.datetime(2026, 3, 1)
    later = dt.datetime(2026, 3, 2)
    rows = [
        ("r/p/a", "f1.csv", 1, "id,title,ref\r", day),
        ("r/p/a", "f1.csv", 2, "1,x,y\r", day),
        ("r/p/a", "f1.csv", 3, "\r", day),
        ("r/p/a", "f1.csv.resend2", 1, "id,title,ref\r", later),
        ("r/p/a", "f1.csv.resend2", 2, "1,x,y\r", later),
        ("r/p/a", "f1.csv.resend2", 3, "\r", later),
        ("r/p/a", "f2.csv", 1, "id,title,ref\r", later),
        ("r/p/a", "f2.csv", 2, "1,x,z\r", later),
        ("r/p/a", "f2.csv", 3, "\r", later),
        ("r/p/b", "g.txt", 1, "7|t|r", day),
    ]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string, arrived_at timestamp_ntz")
    feeds = {r.feed: tuple(r)[1:] for r in landing_feeds(lines, {"r/p/": ["id", "title", "ref"]}).collect()}
    assert feeds["r/p/a"] == (",", True, 3, 9, 3, 3)
    assert feeds["r/p/b"] == ("|", False, 1, 1, 0, 0)
    resent = [tuple(r) for r in resent_files(lines).collect()]
    assert resent == [("r/p/a", "f1.csv.resend2", "f1.csv", 3)]
