import uuid

import pytest
from pyspark.sql import functions as F

from loadcheck.sources.declarations import Declaration, DeclaredColumn, destination_schema, lookup
from loadcheck.warehouse import Warehouse

DECL = Declaration(
    "finance.by_day",
    (
        DeclaredColumn(1, "entry_id", "BIGINT", False, False),
        DeclaredColumn(2, "booked_on", "DATE", True, True),
        DeclaredColumn(3, "title", "STRING", True, False),
    ),
)


@pytest.fixture()
def warehouse(spark, scratch_dir):
    return Warehouse(spark, scratch_dir, namespace=f"t{uuid.uuid4().hex[:8]}")


def batch(spark, rows):
    return spark.createDataFrame(rows, "title string, booked_on date, entry_id bigint")


def test_declared_order_kept_and_partition_stored_apart(spark, warehouse):
    import datetime as dt

    warehouse.create(DECL)
    out = warehouse.write(DECL.name, batch(spark, [("a", dt.date(2026, 1, 1), 1), ("b", None, 2)]), "append")
    assert out.status == "loaded" and out.rows_written == 2
    stored = warehouse.read(DECL.name)
    assert stored.columns == ["entry_id", "booked_on", "title"]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted([(1, dt.date(2026, 1, 1), "a"), (2, None, "b")], key=str)
    one_day = stored.where(F.col("booked_on") == F.lit(dt.date(2026, 1, 1)))
    assert one_day.count() == 1
    assert warehouse.partition_columns(DECL.name) == ["booked_on"]


def test_required_null_rejects_whole_batch_and_overwrite_checks_first(spark, warehouse):
    warehouse.create(DECL)
    assert warehouse.write(DECL.name, batch(spark, [("a", None, 1)]), "append").status == "loaded"
    rejected = warehouse.write(DECL.name, batch(spark, [("b", None, 2), ("c", None, None)]), "overwrite")
    assert rejected.status == "rejected" and rejected.null_required == 1
    assert warehouse.read(DECL.name).count() == 1


def test_modes(spark, warehouse):
    warehouse.create(DECL)
    b = batch(spark, [("a", None, 1)])
    assert warehouse.write(DECL.name, b, "IGNORE").status == "ignored"
    assert warehouse.write(DECL.name, b, "ErrorIfExists").status == "failed"
    assert warehouse.write(DECL.name, b, "sideways").status == "failed"
    assert warehouse.write(DECL.name, b, "Overwrite").status == "loaded"
    assert warehouse.write(DECL.name, b, "append").status == "loaded"
    assert warehouse.read(DECL.name).count() == 2
    assert warehouse.write("finance.other", b, "ignore").status == "written"
    assert warehouse.read("finance.other").count() == 1
    assert warehouse.write("finance.missing", b, "append").status == "missing_target"


def test_exact_names_and_drop(spark, warehouse):
    warehouse.create(DECL)
    assert warehouse.exists("finance.by_day")
    assert not warehouse.exists("Finance.By_Day")
    warehouse.drop(DECL.name)
    assert not warehouse.exists(DECL.name)
    warehouse.create(DECL)
    assert warehouse.read(DECL.name).count() == 0


def test_replace_rows_of_one_load(spark, warehouse):
    decl = Declaration(
        "finance.loads",
        (DeclaredColumn(1, "v", "STRING", True, False), DeclaredColumn(2, "snapshot_id", "STRING", False, False)),
    )
    warehouse.create(decl)
    stored = spark.createDataFrame([("a", "S"), ("b", "S"), ("c", "T")], "v string, snapshot_id string")
    warehouse.write(decl.name, stored, "append")
    new = spark.createDataFrame([("z", "S")], "v string, snapshot_id string")
    for _ in range(3):
        warehouse.replace_rows(decl.name, new, "snapshot_id", "S")
    assert sorted(map(tuple, warehouse.read(decl.name).collect())) == [("c", "T"), ("z", "S")]


@pytest.mark.parametrize("partitioned", [False, True])
def test_failed_overwrite_keeps_stored_rows(spark, warehouse, partitioned):
    decl = Declaration(
        "finance.kept",
        (DeclaredColumn(1, "v", "STRING", True, False), DeclaredColumn(2, "day", "STRING", False, partitioned)),
    )
    warehouse.create(decl)
    warehouse.write(decl.name, spark.createDataFrame([("a", "1"), ("b", "2")], "v string, day string"), "append")
    new = spark.createDataFrame([("z", "3"), ("y", "3")], "v string, day string")
    failing = new.withColumn("v", F.expr("if(v = 'y', raise_error('stopped on purpose'), v)"))
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.insert(decl.name, failing, overwrite=True)
    assert sorted(map(tuple, warehouse.read(decl.name).collect())) == [("a", "1"), ("b", "2")]
    warehouse.insert(decl.name, new, overwrite=True)
    assert sorted(map(tuple, warehouse.read(decl.name).collect())) == [("y", "3"), ("z", "3")]
    assert warehouse.required(decl.name) == ["day"]
    assert warehouse.partition_columns(decl.name) == (["day"] if partitioned else [])


def test_stop_between_renames_is_mended(spark, warehouse):
    decl = Declaration("finance.stopped", (DeclaredColumn(1, "v", "STRING", True, False),))
    warehouse.create(decl)
    warehouse.write(decl.name, spark.createDataFrame([("a",)], "v string"), "append")
    old = warehouse.identifier(decl.name + "__replaced")
    spark.sql(f"ALTER TABLE {warehouse.identifier(decl.name)} RENAME TO {old}")
    assert [r.v for r in warehouse.read(decl.name).collect()] == ["a"]


def test_destination_schema_from_declarations(spark):
    rows = [
        ("t.x", 1, "a", "BIGINT", False, False),
        ("t.x", 2, "B", "STRING", True, True),
        ("t.x", 3, "c", "DATE", True, False),
    ]
    decls = spark.createDataFrame(
        rows, "target_table string, position int, column_name string, data_type string, nullable boolean, partition_column boolean"
    )
    got = destination_schema(decls, "t.x", ["c", "b", "c", "zz"]).collect()
    assert [tuple(r) for r in got] == [(1, "a", "BIGINT", False), (2, "B", "STRING", True)]
    assert destination_schema(decls, "T.x", []).count() == 0
    assert lookup(decls, "t.x").partition_columns == ["B"]


def test_replace_rows_of_one_load_partition(spark, warehouse):
    decl = Declaration(
        "finance.loads_by_id",
        (DeclaredColumn(1, "v", "STRING", True, False), DeclaredColumn(2, "snapshot_id", "STRING", False, True)),
    )
    warehouse.create(decl)
    stored = spark.createDataFrame([("a", "S"), ("b", "S"), ("c", "T")], "v string, snapshot_id string")
    warehouse.write(decl.name, stored, "append")
    new = spark.createDataFrame([("z", "S")], "v string, snapshot_id string")
    for _ in range(2):
        warehouse.replace_rows(decl.name, new, "snapshot_id", "S")
    assert sorted(map(tuple, warehouse.read(decl.name).collect())) == [("c", "T"), ("z", "S")]
