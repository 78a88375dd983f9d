"""Cutting lines into CSV records when a quoted value may hold line breaks.

Whether a line continues the record before it depends on all lines before it in the file.  But a
line can do only four things to the state "inside quotes": leave it, turn it round, or end it
inside or outside whatever it was.  So its effect is worked out for both states from the line
alone, and effects are chained with running sums: first inside blocks of lines, then over the
blocks of each file, which are few.  The lines of one huge file are thus cut by many tasks.

A quote opens a value only where a field begins, and closes it only where a field ends; elsewhere
it is an ordinary character.  So is a quote after the escape character, or a doubled quote when
the escape character is the quote itself.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.functions.text import quote_name
from loadcheck.sources.options import CsvDialect

#: Lines that one task chains in a row.
BLOCK_LINES = 20_000


def is_comment(text: Column, dialect: CsvDialect) -> Column:
    return text.startswith(dialect.comment) if dialect.comment else F.lit(False)


def quote_effect(text: Column, dialect: CsvDialect) -> tuple[Column, Column]:
    """Whether a line ends inside quotes: if it starts outside them, and if it starts inside."""
    if not dialect.quote:
        return F.lit(False), F.lit(False)
    q, sep = re.escape(dialect.quote), re.escape(dialect.sep)
    if dialect.escape == dialect.quote:
        bare = F.regexp_replace(text, q + q, "")
    elif dialect.escape:
        # Any ordinary character can stand for an escaped one here.
        ordinary = next(c for c in "xyz" if c not in (dialect.sep, dialect.quote))
        bare = F.regexp_replace(text, f"{re.escape(dialect.escape)}[{q}{re.escape(dialect.escape)}]", ordinary)
    else:
        bare = text
    # The rest of a value up to the quote that closes it.
    rest = f"[^{q}]*+(?:{q}(?!{sep}|\\z)[^{q}]*+)*+{q}(?={sep}|\\z)"

    def opens(line: Column) -> Column:
        return F.regexp_replace(line, f"(?:^|(?<={sep})){q}{rest}", "").rlike(f"(?:^|{sep}){q}")

    closed = F.regexp_replace(bare, f"^{rest}", "")
    plain = ~F.contains(text, F.lit(dialect.quote))
    outside = F.when(plain | is_comment(text, dialect), False).otherwise(opens(bare))
    inside = F.when(plain, True).otherwise((closed == bare) | opens(closed))
    return outside, inside


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be null; the keys stay once."""
    renamed = right.select(*[F.col(quote_name(c)).alias(f"_lc_k_{c}" if c in keys else c) for c in right.columns])
    on = F.lit(True)
    for key in keys:
        on = on & left[quote_name(key)].eqNullSafe(renamed[quote_name(f"_lc_k_{key}")])
    return left.join(renamed, on).drop(*[f"_lc_k_{key}" for key in keys])


def _chained(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Adds ``_turns`` and ``_fixed``, from which :func:`_state_before` tells the state before each row."""
    before = Window.partitionBy(*map(quote_name, keys)).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.col("_out") & ~F.col("_in")).cast("int")
    rows = rows.withColumn("_turns", F.coalesce(F.sum(turn).over(before), F.lit(0)))
    fixed = F.when(F.col("_out") == F.col("_in"), F.struct(F.col("_out").alias("state"), "_turns"))
    return rows.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))


def _state_before(start: Column) -> Column:
    """The state before a row, given the state before the first row of its group."""
    known = F.coalesce(F.col("_fixed.state"), start)
    since = F.col("_turns") - F.coalesce(F.col("_fixed._turns"), F.lit(0))
    return known != (since % 2 == 1)


def _after(state: Column) -> Column:
    return F.when(state, F.col("_in")).otherwise(F.col("_out"))


def multiline_records(lines: DataFrame, dialect: CsvDialect, keys: Sequence[str]) -> DataFrame:
    """Records of lines (``keys``, which name a file, ``line_no`` and ``text``): keys, ``line_no``
    of the first line, ``text`` with lines joined by a line feed, and ``open_quote``, true when the
    file ends inside the record's quotes.  Comment lines between records are no part of any.
    """
    outside, inside = quote_effect(F.col("text"), dialect)
    # One column names a block, nulls included, so that all steps below share one shuffle of the lines.
    block = F.struct(*map(quote_name, keys), F.floor(F.col("line_no") / BLOCK_LINES).alias("_block")).alias("_own")
    rows = lines.select(block, "line_no", "text", outside.alias("_out"), inside.alias("_in"))
    rows = _chained(rows, ["_own"], "line_no")

    # What a whole block does, and where its last record starts, for both states before it.
    def last_start(state: bool) -> Column:
        return F.max(F.when(~_state_before(F.lit(state)), F.col("line_no")))

    effects = F.struct(*[_after(_state_before(F.lit(state))).alias(name) for name, state in (("_out", False), ("_in", True))])
    blocks = rows.groupBy("_own").agg(
        F.max_by(effects, "line_no").alias("_effect"), last_start(False).alias("_last_out"), last_start(True).alias("_last_in")
    )
    blocks = _chained(blocks.select("_own", "_own.*", "_effect.*", "_last_out", "_last_in"), keys, "_block")
    blocks = blocks.withColumn("_start", _state_before(F.lit(False)))
    earlier = Window.partitionBy(*map(quote_name, keys)).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_start"), F.col("_last_in")).otherwise(F.col("_last_out"))).over(earlier)
    blocks = blocks.select("_own", "_start", last.alias("_before"))

    rows = rows.join(blocks, "_own").withColumn("_inside", _state_before(F.col("_start")))
    upto = Window.partitionBy("_own").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    begun = F.coalesce(F.max(F.when(~F.col("_inside"), F.col("line_no"))).over(upto), F.col("_before"))
    rows = rows.withColumn("_record", begun).where(F.col("_inside") | ~is_comment(F.col("text"), dialect))
    names = [F.col("_own")[key].alias(key) for key in keys]
    # Most records are a single line; only the lines of the others have to be brought together.
    goes_on = _after(F.col("_inside"))
    single = rows.where(~F.col("_inside") & ~goes_on).select(*names, "line_no", "text", F.lit(False).alias("open_quote"))
    several = rows.where(F.col("_inside") | goes_on).select(*names, "_record", "line_no", "text", goes_on.alias("_open"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda line: line["text"])
    joined = several.groupBy(*map(quote_name, keys), F.col("_record").alias("line_no")).agg(
        F.array_join(texts, "\n").alias("text"), F.max_by("_open", "line_no").alias("open_quote")
    )
    return single.unionByName(joined)
