"""What a queue of loads leaves behind, against outcomes and rows written down by hand."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from loadcheck.plans import aftermath
from loadcheck.plans.load import LoadContext, RequestedFiles, known_requests, run_load_requests
from loadcheck.sources.declarations import lookup_all
from loadcheck.warehouse import Warehouse

TARGET, NUMBERS = "registry.people", "registry.numbers"
START = datetime.datetime(2026, 1, 1)

# Made up for the test: (feed, file, lines).
FILES = [
    ("people", "a.csv", ["1,Ann", "2,Bo", "2,Bo"]),
    ("people", "b.csv", ["3,Cy"]),
    ("other", "c.csv", ["4,Di"]),
    ("other", "d.csv", ["x,7"]),
    ("unread", "e.csv", ["5,Ed"]),
]
# load_id, target, source path, load id to stamp, mode, partition count, options; then status and rows.
REQUESTS = [
    (1, TARGET, "people/a.csv", "L1", "append", None, [], "loaded", 3),
    (2, TARGET, "other/c.csv", "L2", "OVERWRITE", None, [], "loaded", 1),
    (3, TARGET, "people/b.csv", "L3", "append", None, [], "loaded", 1),
    (4, TARGET, "people/b.csv", "L3", "append", None, [], "loaded", 1),
    (5, TARGET, "people/", "L5", "ignore", None, [], "ignored", 0),
    (6, TARGET, "people", "L6", "ignore", 0, [], "failed", 0),
    (7, TARGET, "people", "L7", "errorifexists", None, [], "failed", 0),
    (8, "registry.People", "people", "L8", "append", None, [], "missing_target", 0),
    (9, TARGET, "people/missing.csv", "L9", "append", None, [], "failed", 0),
    (10, NUMBERS, "other/d.csv", "L10", "append", None, [], "rejected", 0),
    (11, NUMBERS, "other/d.csv", "L11", "append", None, [("mode", "FAILFAST")], "failed", 0),
]


@pytest.fixture(scope="module")
def queue(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reconcile"))
    columns = [(TARGET, 1, "id", "STRING", True), (TARGET, 2, "name", "STRING", True), (TARGET, 3, "snapshot_id", "STRING", True)]
    columns += [(NUMBERS, 1, "id", "INT", False), (NUMBERS, 2, "n", "INT", True), (NUMBERS, 3, "snapshot_id", "STRING", True)]
    declarations = spark.createDataFrame(
        [(*c, False) for c in columns],
        "target_table STRING, position INT, column_name STRING, data_type STRING, nullable BOOLEAN, partition_column BOOLEAN",
    )
    lines = spark.createDataFrame(
        [(feed, name, i, line) for feed, name, text in FILES for i, line in enumerate(text, 1)],
        "feed STRING, file_name STRING, line_no INT, line STRING",
    )
    requests = spark.createDataFrame(
        [
            (i, target, path, False, "snapshot_id", stamp, mode, [], ["snapshot_id"], options, count, START + datetime.timedelta(hours=i))
            for i, target, path, stamp, mode, count, options, *_ in REQUESTS
        ],
        "load_id BIGINT, target_table STRING, source_path STRING, with_header BOOLEAN, snapshot_column STRING, snapshot_id STRING,"
        " write_mode STRING, partition_columns ARRAY<STRING>, exclude_columns ARRAY<STRING>,"
        " csv_options ARRAY<STRUCT<key: STRING, value: STRING>>, num_partitions INT, requested_at TIMESTAMP",
    )
    warehouse = Warehouse(spark, f"{folder}/w", namespace=f"t{uuid.uuid4().hex[:8]}")
    for declaration in lookup_all(declarations).values():
        warehouse.create(declaration)
    ctx = LoadContext(spark, warehouse, declarations, lines)
    aside = Warehouse(spark, f"{folder}/aside", namespace=f"t{uuid.uuid4().hex[:8]}")
    return ctx, requests, run_load_requests(ctx, requests), aside


def test_every_outcome(queue):
    _, _, outcomes, _ = queue
    assert {tuple(r) for r in outcomes.collect()} == {(r[0], *r[-2:]) for r in REQUESTS}


def test_folder_requests_are_not_multiplied_by_files(queue):
    ctx, requests, _, _ = queue
    # The same folder, requested 20 times and read in two ways.
    folder = requests.where("load_id = 5").withColumn("write_mode", F.lit("append")).drop("load_id", "csv_options")
    options = F.when(F.col("load_id") % 2 == 0, F.array(F.struct(F.lit("multiLine").alias("key"), F.lit("true").alias("value"))))
    many = ctx.spark.range(20).withColumnRenamed("id", "load_id").withColumn("csv_options", options).crossJoin(folder)
    files = RequestedFiles(ctx, known_requests(ctx, many, None))
    assert (files.sources.count(), files.files.count(), files.lines.count()) == (20, 2, 4)
    counted = files.counts().groupBy("load_id").agg(F.sum("n").alias("n"), F.min("file_name").alias("first")).collect()
    files.drop()
    assert sorted(map(tuple, counted)) == [(i, 4, "a.csv") for i in range(20)]


def test_causes_of_failed_requests(queue):
    ctx, requests, outcomes, _ = queue
    found = {tuple(r) for r in aftermath.explain_failures(ctx, requests, outcomes).collect()}
    assert found == {
        (6, "num_partitions", None, None, None, None),
        (7, "target_exists", None, None, None, None),
        (8, "missing_target", None, None, None, None),
        (9, "source_path", None, None, None, None),
        (10, "required_null", "id", 1, "d.csv", 1),
        (11, "malformed", None, 1, "d.csv", 1),
    }
