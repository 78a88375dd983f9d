"""Reading CSV into an imposed schema, by position.

Two inputs give the same records:

- **Landed files** (:func:`read_landed`): a DataFrame with one row per physical line of
  each landed file (``feed, file_name, line_no, line``), as the landing zone stores them.
  Records are cut from lines with Spark's own CSV parser (``from_csv``), so the read is a
  narrow, splittable plan with no shuffle; only multi-line records, and a header below
  comments, need to know other lines of the file.
- **Files on storage** (:func:`read_csv_files`): a file or a folder, through
  ``spark.read.csv``.

Both read every field as text first, with a ``_corrupt_record`` column that Spark fills
when a record has more or fewer fields than the schema, then convert each field with the
strict rules of :mod:`loadcheck.functions.typed`.  Fields bind by position: field i fills
column i whatever the header line says; missing fields are null and extra fields dropped.
An empty field, quoted or not, is null; the text ``null`` is a value; blanks, case and
Unicode stay as they are; a ``\\r`` before the line end is not part of a value.

Every record carries metadata columns (prefixed ``_lc_``): its source file, first line
number, raw text, and whether it is malformed, and why.  A record is malformed when its
field count differs from the schema (``field_count``), when a non-empty field does not fit
its type (``bad_value``), or, reading line by line, when it ends inside an open quote.
The parse mode decides what happens to malformed records: PERMISSIVE keeps them with
nulls in the bad fields, DROPMALFORMED drops them, FAILFAST fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcheck.functions.text import quote_name
from loadcheck.functions.typed import parse_field_sql
from loadcheck.sources import records as cut
from loadcheck.sources.options import DROPMALFORMED, FAILFAST, CsvDialect

CORRUPT = "_lc_corrupt"
FEED = "_lc_feed"
FILE = "_lc_file"
LINE_NO = "_lc_line_no"
RECORD = "_lc_record"
OPEN_QUOTE = "_lc_open_quote"
FIELD_COUNT_OK = "_lc_field_count_ok"
VALUES_OK = "_lc_values_ok"
FIRST = "_lc_first"


class SourceNotFound(FileNotFoundError):
    """The source path names no landed file and no feed folder."""


class MalformedCsv(ValueError):
    """A fail-fast read met a malformed record."""


def _raw_name(i: int) -> str:
    return f"_lc_f{i}"


def _string_schema_ddl(n: int) -> str:
    fields = [f"{_raw_name(i)} STRING" for i in range(n)]
    return ", ".join(fields + [f"{CORRUPT} STRING"])


# ---------------------------------------------------------------------------
# landed files


def select_source(lines: DataFrame, source_path: str) -> DataFrame:
    """Lines of one landed file (``feed/file_name``) or a feed folder (``feed`` or ``feed/``).

    A plain filter on the line table, pushed down to the scan.
    """
    folder_only = source_path.endswith("/")
    path = source_path.rstrip("/")
    feed, _, name = path.rpartition("/")
    is_folder = F.col("feed") == F.lit(path)
    if folder_only or not feed:
        return lines.where(is_folder)
    return lines.where(is_folder | ((F.col("feed") == F.lit(feed)) & (F.col("file_name") == F.lit(name))))


def source_exists(lines: DataFrame) -> bool:
    return bool(lines.select(F.lit(1)).limit(1).collect())


def landed_records(lines: DataFrame, dialect: CsvDialect, carry: Sequence[str] = (), mark_first: bool = False) -> DataFrame:
    """One row per CSV record of landed lines.

    Columns ``carry`` (kept as they are; a line may appear once per value of them, e.g.
    once per load reading it), ``feed, file_name, line_no`` (first line of the record),
    ``text`` and ``open_quote``.  Line by line, each non-empty line is a record; with
    multi-line records, a quoted value may go on over several lines
    (:mod:`loadcheck.sources.records`).  The first line (record) of each file is skipped
    when the dialect has a header; with ``mark_first`` it stays, and column ``_lc_first``
    tells it from the others.  Empty lines and comments are skipped.  Where a dialect has
    comments, the first line is the first that is neither empty nor a comment.
    """
    keys = [*carry, "feed", "file_name"]
    base = lines.select(*map(quote_name, keys), "line_no", F.regexp_replace(F.col("line"), "\r$", "").alias("text"))
    if dialect.multiline:
        records = cut.multiline_records(base, dialect, keys)
    else:
        opened, _ = cut.quote_effect(F.col("text"), dialect)
        records = base.where(~cut.is_comment(F.col("text"), dialect)).withColumn("open_quote", opened)
    records = records.where(F.col("text") != "")
    if not (dialect.header or mark_first):
        return records
    if dialect.comment:
        lowest = records.groupBy(*map(quote_name, keys)).agg(F.min("line_no").alias("_lc_lowest"))
        records = cut.join_null_safe(records, lowest, keys)
        records = records.withColumn(FIRST, F.col("line_no") == F.col("_lc_lowest")).drop("_lc_lowest")
    else:
        records = records.withColumn(FIRST, F.col("line_no") == 1)
    return records if mark_first else records.where(~F.col(FIRST)).drop(FIRST)


def _typed(raw: DataFrame, schema: T.StructType, keep: Sequence[str], dialect: CsvDialect) -> DataFrame:
    """Typed columns from the raw text fields, plus the validity flags (one SQL projection)."""
    values, fits = [], []
    options = dict(dialect.extra)
    # With a null text of its own, Spark no longer reads an empty field as null.
    own_null = "nullvalue" in options
    for i, field in enumerate(schema.fields):
        text = f"nullif({_raw_name(i)}, '')" if own_null else _raw_name(i)
        value, ok = parse_field_sql(text, field.dataType, options.get("dateformat"), options.get("timestampformat"))
        values.append(f"CAST({value} AS {field.dataType.simpleString()}) AS {quote_name(field.name)}")
        fits.append(ok)
    values_ok = " AND ".join(fits) if fits else "true"
    return raw.selectExpr(
        *values,
        *[quote_name(k) for k in keep],
        f"{CORRUPT} IS NULL AS {FIELD_COUNT_OK}",
        f"({values_ok}) AS {VALUES_OK}",
    )


def parse_records(
    records: DataFrame, schema: T.StructType, dialect: CsvDialect, carry: Sequence[str] = ()
) -> DataFrame:
    """Records (``text`` column) parsed into ``schema`` with metadata and ``carry`` columns."""
    carry = list(carry)
    parsed = records.select(
        *carry,
        F.col("feed").alias(FEED),
        F.col("file_name").alias(FILE),
        F.col("line_no").alias(LINE_NO),
        F.col("text").alias(RECORD),
        F.col("open_quote").alias(OPEN_QUOTE),
        F.from_csv(
            F.col("text"),
            _string_schema_ddl(len(schema.fields)),
            {**dialect.line_options(), "sep": dialect.sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT},
        ).alias("r"),
    ).select(*carry, FEED, FILE, LINE_NO, RECORD, OPEN_QUOTE, "r.*")
    return _typed(parsed, schema, [*carry, FEED, FILE, LINE_NO, RECORD, OPEN_QUOTE], dialect)


def malformed(frame: DataFrame) -> Column:
    """True for records that break the schema (count, value or open quote)."""
    return ~F.col(FIELD_COUNT_OK) | ~F.col(VALUES_OK) | F.col(OPEN_QUOTE)


def reason(frame: DataFrame) -> Column:
    """First reason a record is bad: field_count (an open quote counts here), bad_value."""
    return F.when(~F.col(FIELD_COUNT_OK) | F.col(OPEN_QUOTE), F.lit("field_count")).when(
        ~F.col(VALUES_OK), F.lit("bad_value")
    )


def data_columns(frame: DataFrame, schema: T.StructType) -> DataFrame:
    return frame.select(*[F.col(quote_name(f.name)) for f in schema.fields])


@dataclass
class CsvRead:
    """A parsed CSV source: typed columns plus per-record metadata."""

    frame: DataFrame
    schema: T.StructType
    dialect: CsvDialect

    def kept(self) -> DataFrame:
        """Records the parse mode keeps, with metadata (FAILFAST keeps all; see rows)."""
        if self.dialect.mode == DROPMALFORMED:
            return self.frame.where(~malformed(self.frame))
        return self.frame

    def rows(self) -> DataFrame:
        """The rows of the read, in the schema's columns.

        Under FAILFAST this runs a check first and raises :class:`MalformedCsv` if any
        record is malformed.
        """
        if self.dialect.mode == FAILFAST:
            bad = self.frame.where(malformed(self.frame)).select(F.lit(1)).limit(1).collect()
            if bad:
                raise MalformedCsv("fail-fast read met a malformed record")
        return data_columns(self.kept(), self.schema)


def read_landed(lines: DataFrame, schema: T.StructType, dialect: CsvDialect) -> CsvRead:
    """Parse landed lines (already selected for one source) into ``schema``."""
    return CsvRead(parse_records(landed_records(lines, dialect), schema, dialect), schema, dialect)


def read_landed_source(
    lines: DataFrame, source_path: str, schema: T.StructType, dialect: CsvDialect, check_exists: bool = True
) -> CsvRead:
    """Parse the landed file or feed folder named by ``source_path``.

    Raises :class:`SourceNotFound` when no landed line belongs to the path.
    """
    selected = select_source(lines, source_path)
    if check_exists and not source_exists(selected):
        raise SourceNotFound(source_path)
    return read_landed(selected, schema, dialect)


# ---------------------------------------------------------------------------
# files on storage


def read_csv_files(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    dialect: CsvDialect,
    num_partitions: int | None = None,
) -> CsvRead:
    """Read CSV files (a file, a folder, or a list) into ``schema`` by position.

    Spark lists the files; ``_``-prefixed files are skipped, any extension is read, and
    with a header the first line of each file is skipped.  The metadata columns give the
    file path; line numbers are not known here and are null.
    """
    raw = (
        spark.read.schema(_string_schema_ddl(len(schema.fields)))
        .options(**dict(dialect.extra))
        .option("sep", dialect.sep)
        .option("header", str(dialect.header).lower())
        .option("multiLine", str(dialect.multiline).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    raw = raw.select(
        "*",
        F.col("_metadata.file_path").alias(FILE),
        F.lit(None).cast("string").alias(FEED),
        F.lit(None).cast("int").alias(LINE_NO),
        F.col(CORRUPT).alias(RECORD),
        F.lit(False).alias(OPEN_QUOTE),
    )
    if num_partitions is not None:
        raw = repartition_rows(raw, num_partitions)
    return CsvRead(_typed(raw, schema, [FEED, FILE, LINE_NO, RECORD, OPEN_QUOTE], dialect), schema, dialect)


def repartition_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over exactly ``n`` partitions (an absolute count)."""
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"partition count must be a whole number of at least 1, got {n!r}")
    return df.repartition(n)
