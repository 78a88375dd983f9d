"""Reports on the landing zone itself: its feeds, and files landed twice.

Both read the line table whole and grow with it: one aggregation per feed for the feed
report; a fingerprint per file, then an exact line-by-line check, for re-sent files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.sources import sniff


def landing_feeds(lines: DataFrame, file_columns: dict[str, Sequence[str]]) -> DataFrame:
    """One row per feed: feed, sep, header, n_files, n_lines, crlf_files, empty_lines.

    ``file_columns`` maps a feed prefix to the columns its files hold, for the dialect.
    """
    dialects = None
    for prefix, columns in file_columns.items():
        part = sniff.feed_dialects(lines, list(columns), prefix)
        dialects = part if dialects is None else dialects.unionByName(part)
    per_file = lines.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("crlf"),
        F.sum((F.regexp_replace("line", "\r$", "") == "").cast("int")).alias("empty"),
    )
    per_feed = per_file.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("crlf").cast("long").alias("crlf_files"),
        F.sum("empty").cast("long").alias("empty_lines"),
    )
    return per_feed.join(dialects, "feed", "left").select(
        "feed", "sep", "header", "n_files", "n_lines", "crlf_files", "empty_lines"
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Landed files whose lines equal those of an earlier file of the same feed.

    One row per re-sent file: feed, file_name, resent_of (the earliest file with the same
    lines, by arrival then name), n_lines.  Files are compared by two 64-bit digests of
    their numbered lines, which are summed up where the lines lie; no line is sorted.
    """
    digests = [F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line")).alias(f"digest_{salt}") for salt in (1, 2)]
    files = lines.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("arrived_at").alias("arrived_at"), *digests
    )
    group = Window.partitionBy("feed", "digest_1", "digest_2", "n_lines").orderBy("arrived_at", "file_name")
    ranked = files.withColumn("rank", F.row_number().over(group)).withColumn("resent_of", F.first("file_name").over(group))
    return ranked.where(F.col("rank") > 1).select("feed", "file_name", "resent_of", "n_lines")
