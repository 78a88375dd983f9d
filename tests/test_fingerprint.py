import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadcheck.functions import polyhash
from loadcheck.operators.fingerprint import fingerprint, fingerprint_value


def java_hash(text: str) -> int:
    """Plain sequential String.hashCode over UTF-16 code units."""
    h = 0
    units = text.encode("utf-16-le")
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i : i + 2], "little")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_golden_two_row_load(spark):
    rows = [("123", "dick smith", "55", "12345678901234567"), ("321", "jane smith", "411", "12345678901234567")]
    df = spark.createDataFrame(rows, "id string, title string, ref string, snapshot_id string")
    assert fingerprint_value(df) == -754778998
    assert fingerprint_value(df.union(df)) == -139992295
    assert fingerprint_value(df.limit(0)) == -1702631489
    assert fingerprint_value(df.select("id", "title", "ref")) == 382596973
    nulls = df.withColumn("snapshot_id", F.lit(None).cast("string"))
    assert fingerprint_value(nulls) == 1899871318


def test_vectors_with_nulls_newlines_and_surrogates(spark):
    rows = [(None, None), ("1", "é"), ("10", "a\nb"), ("2", "\U0001F600"), ("3", None), ("4", "")]
    df = spark.createDataFrame(rows, "k string, v string")
    for n in (1, 3, 7):
        assert fingerprint_value(df.repartition(n)) == -369162500


def test_collision_of_weak_hash(spark):
    for v in ("Aa", "BB"):
        assert fingerprint_value(spark.createDataFrame([(v,)], "v string")) == 115510


def test_segment_summaries_match_sequential_hash():
    texts = ["", "a", "\U0001F600x", "日本", "", "z" * 100]
    arr = pa.array(texts)
    starts = np.array([0, 2, 3], dtype=np.int64)
    h, p = polyhash.segment_summaries(arr, starts)
    for j, (a, b) in enumerate([(0, 2), (2, 3), (3, 6)]):
        seg = "".join(texts[a:b])
        assert polyhash.to_signed(int(h[j])) == java_hash(seg)
        assert int(p[j]) == pow(31, len(seg.encode("utf-16-le")) // 2, 1 << 32)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.text(max_size=6))),
        max_size=25,
    ),
    st.integers(1, 6),
)
def test_matches_sequential_hash(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v string").repartition(parts)
    ordered = sorted(
        rows,
        key=lambda r: (
            r[0],
            "_".join(str(x) for x in r if x is not None).encode("utf-8"),
        ),
    )
    text = "k_v" + "".join("_".join(str(x) for x in r if x is not None) for r in ordered)
    assert fingerprint_value(df, order_by=["k"]) == java_hash(text)


def test_tied_keys_do_not_depend_on_partitioning(spark):
    rows = [("hot", str(i % 7), i) for i in range(300)] + [("cold", "x", 1)]
    df = spark.createDataFrame(rows, "a string, b string, c int")
    values = {fingerprint_value(df.repartition(n), order_by=["a"]) for n in (1, 4, 9)}
    assert len(values) == 1


def test_grouped_equals_per_group(spark):
    rows = [("s1", i, f"t{i}") for i in range(50)] + [("s2", i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "snapshot_id string, n int, t string")
    grouped = {r.snapshot_id: (r.n_rows, r.fingerprint) for r in fingerprint(df, by=["snapshot_id"]).collect()}
    for s in ("s1", "s2"):
        part = df.where(F.col("snapshot_id") == s)
        assert grouped[s] == (part.count(), fingerprint_value(part))


def test_no_rows_reach_one_task_before_the_merge(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("id")).withColumn("v", F.col("id").cast("string"))
    plan = fingerprint(df)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "rangepartitioning" in plan.lower()


def test_groups_spanning_arrow_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    rows = [(f"s{i % 3}", i, "\U0001F600" * (i % 4) + str(i)) for i in range(200)] + [(None, 1, "n")]
    df = spark.createDataFrame(rows, "snapshot_id string, n int, t string")
    spark.conf.set(key, "7")
    try:
        grouped = {r.snapshot_id: (r.n_rows, r.fingerprint) for r in fingerprint(df, by=["snapshot_id"]).collect()}
        whole = fingerprint_value(df.repartition(2))
    finally:
        spark.conf.set(key, previous)
    for s in ("s0", "s1", "s2"):
        part = df.where(F.col("snapshot_id") == s)
        assert grouped[s] == (part.count(), fingerprint_value(part))
    assert grouped[None][0] == 1
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[0] or "", r[1], "_".join(str(x) for x in r if x is not None).encode()))
    text = "snapshot_id_n_t" + "".join("_".join(str(x) for x in r if x is not None) for r in ordered)
    assert whole == java_hash(text)


def test_only_sort_keys_are_shuffled_where_they_fix_the_text(spark):
    df = spark.createDataFrame([(2, "b", 0.0), (1, "a", -0.0)], "k int, v string, x double")
    for names, keys, texts in ((["v"], ["k", "v"], 0), (["k", "v"], ["k"], 1), (["x"], ["x"], 1)):
        plan = fingerprint(df, names, keys)._jdf.queryExecution().optimizedPlan().toString()
        below_sort = plan[plan.index("Sort [") :].split("\n", 1)[1]
        assert below_sort.count("_lc_text") == texts
    zeros = spark.createDataFrame([(0.0,), (-0.0,), (0.0,)], "x double")
    assert fingerprint_value(zeros.repartition(3)) == java_hash("x-0.00.00.0")
