"""Landing feeds: their files and their CSV dialect.

Every feed of a landing zone keeps one dialect: a separator among ``,`` ``;`` ``|``, and
a header line or none.  The dialect is read off the landed lines with two small
aggregations: the separator is the candidate that splits most of a feed's lines
into the expected number of fields; a feed has a header when the first line of its files
names the expected columns (case ignored, in order or reversed, after a byte-order mark).
Every line counts, so a feed whose files begin with misleading lines is read correctly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcheck.sources.options import CsvDialect

SEPARATORS = (",", ";", "|")


def _clean(line: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^\ufeff", "")


def feed_dialects(lines: DataFrame, columns: Sequence[str], feed_prefix: str = "") -> DataFrame:
    """One row per feed (under ``feed_prefix``): feed, sep, header.

    One aggregation per feed over all its lines: for each candidate separator,
    how many lines split into the expected field count, and whether a first line names
    the expected columns.  The best-scoring separator wins (ties: the earlier candidate).
    """
    n = len(columns)
    names = [c.lower() for c in columns]
    landed = lines.where(F.col("feed").startswith(feed_prefix))
    text = _clean(F.col("line"))
    lowered = F.lower(text)
    aggs = []
    for i, sep in enumerate(SEPARATORS):
        fits = (F.size(F.split(text, re.escape(sep))) == n) & (text != "")
        named = (F.col("line_no") == 1) & (
            (lowered == F.lit(sep.join(names))) | (lowered == F.lit(sep.join(reversed(names))))
        )
        aggs.append(F.sum(fits.cast("int")).alias(f"s{i}"))
        aggs.append(F.max(named.cast("int")).alias(f"h{i}"))
    scored = landed.groupBy("feed").agg(*aggs)
    best = F.lit(0)
    for i in range(1, len(SEPARATORS)):
        beats = F.lit(True)
        for j in range(i):
            beats = beats & (F.col(f"s{i}") > F.col(f"s{j}"))
        best = F.when(beats & (F.col(f"s{i}") >= F.greatest(*[F.col(f"s{k}") for k in range(len(SEPARATORS))])), F.lit(i)).otherwise(best)
    sep_col = F.element_at(F.array(*[F.lit(sep) for sep in SEPARATORS]), best + 1)
    header_col = F.element_at(F.array(*[F.col(f"h{i}") for i in range(len(SEPARATORS))]), best + 1) == 1
    return scored.select("feed", sep_col.alias("sep"), F.coalesce(header_col, F.lit(False)).alias("header"))


def dialect_of(lines: DataFrame, feed: str, columns: Sequence[str]) -> CsvDialect:
    row = feed_dialects(lines.where(F.col("feed") == feed), columns).collect()
    if not row:
        raise LookupError(f"no landed lines in feed {feed!r}")
    return CsvDialect(sep=row[0].sep, header=bool(row[0].header))


def files_of(lines: DataFrame, feed_prefix: str = "") -> DataFrame:
    """One row per landed file under ``feed_prefix``: feed, file_name, n_lines, arrived_at."""
    return (
        lines.where(F.col("feed").startswith(feed_prefix))
        .groupBy("feed", "file_name")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("arrived_at").alias("arrived_at"))
    )
