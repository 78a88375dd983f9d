"""Loads into destinations that others own: catalog tables, and tables behind a connector."""

import datetime

import pytest
from pyspark.sql import functions as F

from loadcheck.connector import ConnectorTables, write_through
from loadcheck.plans.load import LoadContext, run_load_requests
from loadcheck.warehouse import CatalogTables

PEOPLE = "elsewhere.people"


@pytest.fixture(params=["catalog", "connector"])
def people(request, spark, scratch_dir):
    """A destination with two rows, and its name."""
    rows = spark.createDataFrame([("01", None), ("2", "")], "id string, snapshot_id string")
    if request.param == "connector":
        write_through(rows, f"{scratch_dir}/people", "orc")
        return ConnectorTables(spark, {PEOPLE: f"{scratch_dir}/people"}, "orc", required=["snapshot_id"]), PEOPLE
    name = f"people_{scratch_dir[-6:].lower()}"
    rows.write.saveAsTable(name)
    return CatalogTables(spark), name


def held(tables, name):
    return sorted((r.id, r.snapshot_id) for r in tables.read(name).select("id", F.coalesce("snapshot_id", F.lit("none")).alias("snapshot_id")).collect())


def test_an_overwrite_that_fails_keeps_all_rows(spark, people):
    tables, name = people
    before = held(tables, name)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up for the test"))).otherwise("x").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        tables.insert(name, broken, overwrite=True)
    assert held(tables, name) == before


def test_an_overwrite_that_stops_is_completed_later(spark, people, monkeypatch):
    tables, name = people
    new = tables.read(name).limit(1).select(F.lit("new").alias("id"), F.lit("L").alias("snapshot_id"))
    replace = type(tables).replace

    def stop(own, target, content):
        replace(own, target, content.limit(0))  # as far as it came
        raise KeyboardInterrupt

    monkeypatch.setattr(type(tables), "replace", stop)
    with pytest.raises(KeyboardInterrupt):
        tables.insert(name, new, overwrite=True)
    monkeypatch.setattr(type(tables), "replace", replace)
    assert held(tables, name) == [("new", "L")]
    # A destination can be overwritten with its own rows.
    tables.insert(name, tables.read(name).unionByName(tables.read(name)), overwrite=True)
    assert held(tables, name) == [("new", "L")] * 2


def test_a_queue_runs_through_a_connector(spark, scratch_dir):
    target = f"{scratch_dir}/people"
    write_through(spark.createDataFrame([("01", "old")], "id string, snapshot_id string"), target, "orc")
    tables = ConnectorTables(spark, {PEOPLE: target, "elsewhere.missing": f"{scratch_dir}/missing"}, "orc", required=["snapshot_id"])
    lines = spark.createDataFrame([("f", "a.csv", 1, "007"), ("f", "b.csv", 1, " x ")], "feed string, file_name string, line_no int, line string")
    asked = [
        (1, PEOPLE, "f/a.csv", "L1", "append", "loaded"),
        (2, "elsewhere.missing", "f/a.csv", "L2", "append", "missing_target"),
        (3, PEOPLE, "f/b.csv", None, "append", "rejected"),
        (4, PEOPLE, "f/b.csv", "L4", "ignore", "ignored"),
    ]
    columns = (
        "load_id long, target_table string, source_path string, with_header boolean, snapshot_column string, snapshot_id string,"
        " write_mode string, partition_columns array<string>, exclude_columns array<string>,"
        " csv_options array<struct<key: string, value: string>>, num_partitions int, requested_at timestamp"
    )

    def run(rows):
        requests = [
            (i, t, path, None, stamp and "snapshot_id", stamp, mode, [], ["snapshot_id"], [], None, datetime.datetime(2026, 1, i))
            for i, t, path, stamp, mode, _ in rows
        ]
        ctx = LoadContext(spark, tables, tables.declarations(), lines)
        got = run_load_requests(ctx, spark.createDataFrame(requests, columns), verify=True).collect()
        assert {r.load_id: r.status for r in got} == {r[0]: r[-1] for r in rows}

    run(asked)
    assert held(tables, PEOPLE) == [("007", "L1"), ("01", "old")]
    run([(5, PEOPLE, "f/", "L5", "Overwrite", "loaded")])
    assert held(tables, PEOPLE) == [(" x ", "L5"), ("007", "L5")]
