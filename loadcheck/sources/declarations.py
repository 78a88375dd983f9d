"""Declared destination schemas.

Destinations are declared in a small table, one row per column, like an information
schema: ``target_table, position, column_name, data_type, nullable, partition_column``.
A destination exists only under its exact name (case and blanks count).  The declared
order is the order CSV fields bind to, even for a partition column, which storage moves
to the end of the physical schema.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@functools.lru_cache(maxsize=256)
def _spark_type(ddl: str) -> T.DataType:
    return T.DataType.fromDDL(ddl)


@dataclass(frozen=True)
class DeclaredColumn:
    position: int
    name: str
    data_type: str
    nullable: bool
    partition: bool

    def spark_type(self) -> T.DataType:
        return _spark_type(self.data_type)


@dataclass(frozen=True)
class Declaration:
    """The declared columns of one destination, in declared order."""

    name: str
    columns: tuple[DeclaredColumn, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def partition_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.partition]

    def schema(self, exclude: Sequence[str] = ()) -> T.StructType:
        """Declared schema less excluded columns (exact names), all fields nullable.

        CSV readers make every field nullable; required columns are enforced on write.
        """
        dropped = set(exclude)
        return T.StructType(
            [T.StructField(c.name, c.spark_type(), True) for c in self.columns if c.name not in dropped]
        )

    def resolve(self, names: Sequence[str]) -> list[str] | None:
        """Declared names for ``names`` matched without regard to case; None if one is unknown."""
        by_lower = {c.name.lower(): c.name for c in self.columns}
        out = []
        for n in names:
            hit = by_lower.get(str(n).lower())
            if hit is None:
                return None
            out.append(hit)
        return out


def destination_schema(declarations: DataFrame, name: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Declared columns of ``name`` less ``exclude``: position, column_name, data_type, nullable.

    A name that is not declared exactly gives zero rows.  Exclusion compares names
    exactly, case included; unknown names in ``exclude`` are ignored.
    """
    rows = declarations.where(F.col("target_table") == F.lit(name)).dropDuplicates(["target_table", "position"])
    if exclude:
        rows = rows.where(~F.col("column_name").isin(list(dict.fromkeys(exclude))))
    return rows.select("position", "column_name", "data_type", "nullable")


DECLARED_COLUMNS = (
    "target_table STRING, position INT, column_name STRING, data_type STRING, nullable BOOLEAN, partition_column BOOLEAN"
)


def declare(table: DataFrame, name: str, required: Sequence[str] = (), partition_columns: Sequence[str] = ()) -> DataFrame:
    """A declaration of ``name`` with the columns and types that a stored table has."""
    rows = [
        (name, i, f.name, f.dataType.simpleString(), f.name not in required, f.name in partition_columns)
        for i, f in enumerate(table.schema.fields, 1)
    ]
    return table.sparkSession.createDataFrame(rows, DECLARED_COLUMNS)


def lookup(declarations: DataFrame, name: str) -> Declaration | None:
    """The declaration of one destination, or None when it is not declared.

    Collects the declared columns of one table: metadata, bounded by its column count.
    """
    rows = (
        declarations.where(F.col("target_table") == F.lit(name))
        .dropDuplicates(["target_table", "position"])
        .select("position", "column_name", "data_type", "nullable", "partition_column")
        .collect()
    )
    if not rows:
        return None
    columns = tuple(
        DeclaredColumn(int(r.position), r.column_name, r.data_type, bool(r.nullable), bool(r.partition_column))
        for r in sorted(rows, key=lambda r: r.position)
    )
    return Declaration(name, columns)


def lookup_all(declarations: DataFrame) -> dict[str, Declaration]:
    """Every declaration (the declaration table is metadata: one row per column)."""
    rows = declarations.dropDuplicates(["target_table", "position"]).collect()
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r.target_table, []).append(r)
    out = {}
    for name, rs in grouped.items():
        cols = tuple(
            DeclaredColumn(int(r.position), r.column_name, r.data_type, bool(r.nullable), bool(r.partition_column))
            for r in sorted(rs, key=lambda r: r.position)
        )
        out[name] = Declaration(name, cols)
    return out
