"""Destinations addressed through a Spark data source connector instead of the catalog.

A destination in an external warehouse is reached through that warehouse's Spark
connector: ``df.write.format(connector).mode(mode).partitionBy(...).save(table)`` and
``spark.read.format(connector).load(table)``.  These functions keep that shape for any
data source on the classpath (``format`` and its ``options``), with the target being
whatever the source takes as a path or table name.  With the built-in file sources
(parquet, orc, json, csv) the target is a folder; partition columns become
sub-folders.  No connector is bundled; a warehouse connector needs its own jar.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadcheck.sources.declarations import DECLARED_COLUMNS, declare
from loadcheck.warehouse import WORKING, BorrowedTables, Warehouse, normalize_mode

# What Spark reports when a source has nothing under a path or name.
_MISSING = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def write_through(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    mode: str = "append",
    partition_columns: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``target`` through the ``fmt`` data source with a save mode (any case)."""
    save_mode = normalize_mode(mode)
    if save_mode is None:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = df.write.format(fmt).mode(save_mode).options(**dict(options or {}))
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.save(target)


def read_through(
    spark: SparkSession, target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read every row of ``target`` through the ``fmt`` data source."""
    return spark.read.format(fmt).options(**dict(options or {})).load(target)


class ConnectorTables(BorrowedTables):
    """Destinations that only a data source connector reaches, for all jobs that load and verify.

    ``targets`` maps each destination's name to what the connector takes as its path or table.
    Columns and types come from the destination itself.  Connectors seldom tell which columns are
    required or partition the data, so the caller does.
    """

    def __init__(
        self,
        spark: SparkSession,
        targets: Mapping[str, str],
        fmt: str = "parquet",
        options: Mapping[str, str] | None = None,
        required: Sequence[str] = (),
        partition_columns: Sequence[str] = (),
        own: Warehouse | None = None,
    ):
        super().__init__(spark, own)
        self.targets, self.fmt, self.options = dict(targets), fmt, options
        self._required, self._partition_columns = list(required), list(partition_columns)

    def stored(self, name: str) -> DataFrame:
        return read_through(self.spark, self.targets[name], self.fmt, self.options)

    def found(self, name: str) -> bool:
        if name not in self.targets:
            return False
        try:
            self.stored(name)
        except AnalysisException as error:
            if error.getCondition() in _MISSING:
                return False
            raise
        return True

    def columns(self, name: str) -> list[str]:
        return self.own.columns(name) if name.startswith(WORKING) else self.stored(name).columns

    def required(self, name: str) -> list[str]:
        return self._required

    def partition_columns(self, name: str) -> list[str]:
        return self._partition_columns

    def read(self, name: str) -> DataFrame:
        if name.startswith(WORKING):
            return self.own.read(name)
        if not self.exists(name):
            raise LookupError(f"destination {name!r} does not exist")
        return self.stored(name)

    def declarations(self) -> DataFrame:
        """The destinations that exist, declared as their connector describes them."""
        frames = [self.spark.createDataFrame([], DECLARED_COLUMNS)]
        for name in filter(self.exists, self.targets):
            frames.append(declare(self.stored(name), name, self._required, self._partition_columns))
        return reduce(DataFrame.unionByName, frames)

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        write_through(rows, self.targets[name], self.fmt, mode, self._partition_columns, self.options)

    def insert(self, name: str, batch: DataFrame, overwrite: bool = False, partitions_only: bool = False) -> None:
        """Append, or replace everything; connectors share no way to replace single partitions."""
        if overwrite:
            self.exchange(name, batch)
        else:
            self._write(name, self.align(name, batch), "append")

    def replace(self, name: str, content: DataFrame) -> None:
        self._write(name, content, "overwrite")

    def create_from(self, name: str, batch: DataFrame, partition_columns: Sequence[str] = (), count: bool = False) -> int | None:
        if name.startswith(WORKING):
            return self.own.create_from(name, batch, partition_columns, count)
        self._write(name, batch, "errorifexists")
        return self.stored(name).count() if count else None

    def drop(self, name: str) -> None:
        if not name.startswith(WORKING):
            raise ValueError(f"a connector can't drop {name!r}")
        self.own.drop(name)
