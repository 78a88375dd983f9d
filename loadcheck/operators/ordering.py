"""Sorting and distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.functions.text import column, row_text
from loadcheck.sources.csvread import repartition_rows

__all__ = ["sort_rows", "numbered", "repartition_rows", "partition_report"]

_TIE = "_lc_tie"


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending global sort on ``keys`` (nulls first), ties broken by the row text.

    Strings order by code point (UTF-8 bytes), numbers by value, dates in time order,
    false before true.  Rows equal in every column are interchangeable.
    """
    if not keys:
        raise ValueError("sort needs at least one key")
    tie = row_text(df, df.columns)
    return (
        df.withColumn(_TIE, tie)
        .orderBy(*[column(k).asc_nulls_first() for k in keys], F.col(_TIE).asc())
        .drop(_TIE)
    )


def numbered(df: DataFrame, keys: Sequence[str], name: str = "position") -> DataFrame:
    """Every row with its 1-based place in :func:`sort_rows` order, over the whole table.

    A global ``row_number()`` would pull the table into one partition.  Instead the sorted
    (range-partitioned) rows are cut from their lineage with a reliable checkpoint, so the
    count of each partition and the rows numbered afterwards come from the same
    partitioning; each row's place is the count of the partitions before it plus its index
    within its own.  The partition offsets are one row per partition, broadcast.
    """
    ordered = sort_rows(df, keys)
    ordered = ordered.select(
        F.spark_partition_id().alias("_lc_pid"),
        F.monotonically_increasing_id().alias("_lc_mid"),
        *[column(c) for c in df.columns],
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_lc_pid").agg(F.count(F.lit(1)).alias("_lc_n"))
    running = Window.orderBy("_lc_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_lc_pid", F.coalesce(F.sum("_lc_n").over(running), F.lit(0)).alias("_lc_off"))
    local_index = F.col("_lc_mid") - F.shiftleft(F.col("_lc_pid").cast("long"), 33)
    return ordered.join(F.broadcast(offsets), "_lc_pid").select(
        (F.col("_lc_off") + local_index + 1).cast("long").alias(name), *[column(c) for c in df.columns]
    )


def partition_report(df: DataFrame, n: int) -> DataFrame:
    """Spread ``df`` over exactly ``n`` partitions; one row: n_rows and n_partitions."""
    spread = repartition_rows(df, n)
    partitions = spread.rdd.getNumPartitions()
    return spread.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(partitions).cast("int").alias("n_partitions")
    )
