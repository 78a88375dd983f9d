"""Ledger entries after loads that ran twice: one copy of each, and the balances they add up to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.functions.text import column


def one_copy_of_each(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One stored row for each combination of ``keys``: the one with the fewest nulls, and of
    those the first in ascending order of all columns, nulls first.

    Rows are reduced where they lie before they are shuffled, so a key may have any number.
    """
    nulls = sum((column(c).isNull().cast("int") for c in df.columns), F.lit(0))
    best = F.min(F.struct(nulls.alias("nulls"), F.struct(*map(column, df.columns)).alias("row")))
    chosen = df.groupBy(*[column(k).alias(f"_lc_k{i}") for i, k in enumerate(keys)]).agg(best.alias("best"))
    return chosen.select("best.row.*")


def daily_balances(entries: DataFrame) -> DataFrame:
    """Per account, currency (in upper case) and booking day: ``n_entries``, their ``movement``,
    and the ``balance`` at the day's end.

    Entries without a day come before all days; a null amount counts as 0.  Entries are summed by
    day first, so the running sum of even the busiest account passes over days, not entries.
    """
    amount = F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))
    days = entries.groupBy("account_ref", F.upper("currency").alias("currency"), "booked_on").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum(amount).alias("movement")
    )
    so_far = Window.partitionBy("account_ref", "currency").orderBy(F.asc_nulls_first("booked_on"))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("balance", F.sum("movement").over(so_far).cast("decimal(38,2)"))
