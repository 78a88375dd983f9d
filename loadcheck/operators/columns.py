"""Column operators: drop, select, stamp a load id, join a row into text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcheck.functions.text import column, row_text


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the listed columns; names match exactly, case included; unknown names are ignored.

    Spark's own ``drop`` matches names without regard to case, so the names are
    filtered against the exact column list first.
    """
    dropped = set(names)
    return df.select(*[column(c) for c in df.columns if c not in dropped])


def resolve_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Column names of ``df`` for ``names`` matched without regard to case.

    An empty list, or a name that matches no column, is an error.
    """
    if not names:
        raise ValueError("the column list is empty")
    exact = set(df.columns)
    lower: dict[str, str] = {}
    for c in df.columns:
        lower.setdefault(c.lower(), c)
    out = []
    for n in names:
        hit = n if n in exact else lower.get(str(n).lower())
        if hit is None:
            raise ValueError(f"no column matches {n!r}")
        out.append(hit)
    return out


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns in the listed order (names matched without regard to case)."""
    return df.select(*[column(c) for c in resolve_columns(df, names)])


def stamp_snapshot(df: DataFrame, snapshot_id: str, column_name: str = "snapshot_id") -> DataFrame:
    """Add ``column_name`` = ``snapshot_id`` as the last column of every row.

    An existing column of that name is replaced, not repeated.  The id is used as given.
    """
    kept = [column(c) for c in df.columns if c.lower() != column_name.lower()]
    return df.select(*kept, F.lit(snapshot_id).cast("string").alias(column_name))


def row_concat(df: DataFrame, names: Sequence[str] | None = None, alias: str = "joined_values") -> DataFrame:
    """One text per row: the values of ``names`` (default all) joined by ``_``, nulls skipped."""
    return df.select(row_text(df, list(names) if names is not None else df.columns).alias(alias))


__all__ = ["drop_columns", "select_columns", "resolve_columns", "stamp_snapshot", "row_concat"]
