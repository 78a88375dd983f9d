"""Row text: a row's values rendered as text and joined by underscores.

Rendering is Spark's own cast to string, so it runs inside generated code:
integers as digits, decimals with their scale (``-0.50``), dates ``yyyy-MM-dd``,
timestamps ``yyyy-MM-dd HH:mm:ss`` with the fraction's trailing zeros cut,
booleans ``true``/``false``.  A null drops out together with its separator,
while an empty string keeps both (``concat_ws`` semantics).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "_"


def quote_name(name: str) -> str:
    """Backtick-quote a column name so dots and odd characters stay literal."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quote_name(name))


def rendered(df: DataFrame, name: str) -> Column:
    """One column as text; arrays of strings are flattened as concat_ws does."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StringType):
        return column(name)
    if isinstance(data_type, T.StringType):
        return column(name)
    return column(name).cast("string")


def row_text(df: DataFrame, names: Sequence[str]) -> Column:
    """The row text over ``names``: non-null values joined by ``_``."""
    return F.concat_ws(SEPARATOR, *[rendered(df, n) for n in names])


def header_text(names: Sequence[str]) -> str:
    return SEPARATOR.join(names)
