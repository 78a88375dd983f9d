"""Strict text-to-type conversion for CSV fields.

Spark's CSV reader is lenient: it accepts ``+5``, ``1e3`` as a decimal, ``2026-1-5`` as a
date, and rounds ``1.234`` into a two-digit decimal.  Loads here accept only these text
forms, and anything else makes the field null and marks the record as holding a bad value:

- integers: optional minus, digits;
- decimal(p, s): optional minus, digits, optionally a point and 1..s digits;
- date: ``yyyy-MM-dd``;
- timestamp: ``yyyy-MM-dd`` alone, or followed by a blank or ``T`` and ``HH:mm:ss`` with
  an optional fraction of 1..6 digits, no time zone;
- boolean: ``true`` or ``false`` in any case;
- floating point: optional minus, digits with an optional point, optional exponent;
- string: any text.

A load may name a pattern of its own for dates or timestamps; then only that form is accepted.

The shape is checked with a regular expression and the value made with ``try_cast``,
so impossible dates (``2026-02-30``) and out-of-range numbers are bad values too.  Every
step is a built-in expression, evaluated in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER = r"^-?[0-9]+$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
BOOLEAN = r"^(?i)(true|false)$"
FLOATING = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def decimal_pattern(scale: int) -> str:
    if scale <= 0:
        return INTEGER
    return r"^-?[0-9]+(\.[0-9]{1," + str(scale) + r"})?$"


def datetime_shape(pattern: str) -> str:
    """A regular expression for texts of the length that a date pattern such as dd.MM.yyyy asks for."""
    shape = ""
    for token in re.finditer(r"'([^']*)'|([A-Za-z])\2*|[^A-Za-z']", pattern):
        letter, width = token[2], len(token[0])
        if letter is None:
            shape += re.escape(token[0] if token[1] is None else token[1])
        elif letter in "yudHhmsS" or (letter == "M" and width < 3):
            shape += f"[0-9]{{{width}}}"
        else:
            shape += ".+"
    return f"^{shape}$"


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pattern(data_type: T.DataType) -> str | None:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGER
    if isinstance(data_type, T.DecimalType):
        return decimal_pattern(data_type.scale)
    if isinstance(data_type, T.DateType):
        return DATE
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return FLOATING
    return None


def parse_field_sql(
    raw: str, data_type: T.DataType, date_format: str | None = None, timestamp_format: str | None = None
) -> tuple[str, str]:
    """(value, fits) as SQL expressions over the raw text expression ``raw``.

    ``fits`` is true when the field is null (empty) or its text has the accepted form
    and converts; ``value`` is null whenever ``fits`` is false.  Plain SQL text keeps
    plan building cheap when many columns of many schemas are parsed at once.
    """
    if isinstance(data_type, T.StringType):
        return raw, "true"
    if isinstance(data_type, T.BooleanType):
        ok = f"({raw} RLIKE {sql_string(BOOLEAN)})"
        return f"(CASE WHEN {ok} THEN lower({raw}) = 'true' END)", f"({raw} IS NULL OR {ok})"
    pattern = _pattern(data_type)
    cast = f"try_cast({raw} AS {data_type.simpleString()})"
    form = date_format if isinstance(data_type, T.DateType) else timestamp_format
    if form and isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        pattern = datetime_shape(form)
        cast = f"CAST(try_to_timestamp({raw}, {sql_string(form)}) AS {data_type.simpleString()})"
    value = cast if pattern is None else f"(CASE WHEN {raw} RLIKE {sql_string(pattern)} THEN {cast} END)"
    return value, f"({raw} IS NULL OR {value} IS NOT NULL)"


def parse_field(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, fits) for one raw text field, as Columns; the same rules as the SQL form."""
    if isinstance(data_type, T.StringType):
        return raw, F.lit(True)
    if isinstance(data_type, T.BooleanType):
        ok = raw.rlike(BOOLEAN)
        return F.when(ok, F.lower(raw) == F.lit("true")), raw.isNull() | ok
    pattern = _pattern(data_type)
    converted = raw.try_cast(data_type)
    if pattern is not None:
        converted = F.when(raw.rlike(pattern), converted)
    return converted, raw.isNull() | converted.isNotNull()
