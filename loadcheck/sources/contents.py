"""Whole CSV files kept as bytes in a table, one row per file, as lines that loads can read.

Each file has its own encoding; its text becomes lines in the layout of landed files
(``feed, file_name, line_no, line``), so the same readers serve both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcheck.functions.text import quote_name

#: Charsets that every Spark session decodes, by their common names.
CHARSETS = ("US-ASCII", "ISO-8859-1", "UTF-8", "UTF-16BE", "UTF-16LE", "UTF-16", "UTF-32")


def decoded(content: Column, encoding: str) -> Column:
    """The text of a binary column, without a byte-order mark."""
    name = encoding.strip().upper().replace("_", "-")
    known = {c.replace("-", ""): c for c in (*CHARSETS, "LATIN1", "ASCII")}
    name = known.get(name.replace("-", ""), name)
    name = {"LATIN1": "ISO-8859-1", "ASCII": "US-ASCII"}.get(name, name)
    if name not in CHARSETS:
        raise ValueError(f"unknown encoding {encoding!r}")
    text = content.cast("string") if name == "UTF-8" else F.decode(content, name)
    return F.regexp_replace(text, "^﻿", "")


def file_lines(files: DataFrame, content: Column, path: Column, encoding: str, carry: Sequence[str] = ()) -> DataFrame:
    """One row per line of each file, with the ``carry`` columns of its file.

    ``content`` is binary and ``path`` names the file as ``folder/name``.  Empty lines above the
    first other one are dropped, so that line 1 is the header, if there is one.
    """
    text = F.regexp_replace(decoded(content, encoding), "^[\r\n]+", "")
    return files.select(
        *map(quote_name, carry),
        F.regexp_extract(path, "^(.*)/[^/]*$", 1).alias("feed"),
        F.regexp_extract(path, "([^/]*)$", 1).alias("file_name"),
        F.posexplode(F.split(text, "\n")).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no") + 1)
