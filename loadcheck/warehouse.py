"""Destinations as Spark catalog tables.

A destination name such as ``finance.ledger_entries`` maps to a Parquet catalog table in a
database of the same first part, prefixed with a namespace so that several environments
(or test runs) share one catalog without colliding.  Each database lives under the
warehouse ``location``; its tables are managed, so dropping one removes its files.

Spark's catalog matches names without regard to case, but a destination exists only
under its exact name: every table records the name it was created under in a table
property, together with its declared column order and its required (non-nullable)
columns.  Parquet tables accept ``NOT NULL`` in DDL but do not enforce it, so required
columns are checked here, for a whole batch, before any row of it is stored.

Writes bind batch columns to destination columns by name, never by position, and keep
the destination's declared schema.  Save modes (any case): ``append``; ``overwrite``
(replace every row; stored rows are removed only after the new ones are written whole); ``ignore`` and ``errorifexists`` (``error``,
``default``), which do nothing, or fail, on an existing destination and create a missing
one from the batch.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcheck.functions.text import quote_name
from loadcheck.session import ensure_checkpoint_dir
from loadcheck.sources.declarations import Declaration

NAME_PROPERTY = "loadcheck.name"
COLUMNS_PROPERTY = "loadcheck.columns"
REQUIRED_PROPERTY = "loadcheck.required"
MARK_PROPERTY = "loadcheck.mark"
#: Follows a destination's name while new content takes its place.
REPLACED = "__replaced"
#: Database of the tables that loads keep for themselves.
WORKING = "loadcheck_runs."

_OVERWRITE_MODE_LOCK = threading.Lock()

SAVE_MODES = {
    "append": "append",
    "overwrite": "overwrite",
    "ignore": "ignore",
    "error": "errorifexists",
    "errorifexists": "errorifexists",
    "default": "errorifexists",
}

LOADED = "loaded"
WRITTEN = "written"
IGNORED = "ignored"
REJECTED = "rejected"
FAILED = "failed"
MISSING_TARGET = "missing_target"


@dataclass(frozen=True)
class WriteOutcome:
    status: str
    rows_written: int = 0
    batch_rows: int = 0
    null_required: int = 0
    detail: str = ""


def normalize_mode(mode: str | None) -> str | None:
    return SAVE_MODES.get((mode or "").strip().lower())


def _sanitize(part: str) -> str:
    text = re.sub(r"[^0-9A-Za-z_]", "_", part).lower()
    return text or "_"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def required_nulls(batch: DataFrame, required: Sequence[str]) -> F.Column:
    """1 for a row with a null in any required column that the batch has, else 0."""
    present = [c for c in required if c in batch.columns]
    if not present:
        return F.lit(0)
    any_null = F.lit(False)
    for c in present:
        any_null = any_null | F.col(quote_name(c)).isNull()
    return F.when(any_null, 1).otherwise(0)


def batch_stats(batch: DataFrame, required: Sequence[str]) -> tuple[int, int]:
    """(rows, rows with a null in a required column) in one aggregation pass."""
    row = batch.agg(F.count(F.lit(1)).alias("n"), F.sum(required_nulls(batch, required)).alias("z")).collect()[0]
    return int(row.n), int(row.z or 0)


class Warehouse:
    """Named destinations stored as catalog tables under one location and namespace."""

    def __init__(self, spark: SparkSession, location: str, namespace: str = "lc"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.namespace = _sanitize(namespace)

    # ------------------------------------------------------------------ names
    def identifier(self, name: str) -> str:
        db, _, table = name.rpartition(".")
        database = f"{self.namespace}__{_sanitize(db) if db else 'default'}"
        return f"`{database}`.`{_sanitize(table)}`"

    def _database(self, name: str) -> str:
        return self.identifier(name).split(".")[0].strip("`")

    def _ensure_database(self, name: str) -> None:
        db = self._database(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION {_sql_string(f'{self.location}/{db}.db')}")

    def _properties(self, name: str) -> dict[str, str] | None:
        ident = self.identifier(name)
        if not self.spark.catalog.tableExists(ident.replace("`", "")):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {ident}").collect()
        return {r[0]: r[1] for r in rows}

    def exists(self, name: str) -> bool:
        props = self._properties(name)
        if props is None and self._properties(f"{name}{REPLACED}") is not None:
            self.spark.sql(f"ALTER TABLE {self.identifier(name + REPLACED)} RENAME TO {self.identifier(name)}")
            props = self._properties(name)
        return props is not None and props.get(NAME_PROPERTY) == name

    # ------------------------------------------------------------------ metadata
    def columns(self, name: str) -> list[str]:
        """Declared column order of an existing destination."""
        props = self._properties(name) or {}
        if COLUMNS_PROPERTY in props:
            return json.loads(props[COLUMNS_PROPERTY])
        return self.spark.table(self.identifier(name)).columns

    def required(self, name: str) -> list[str]:
        props = self._properties(name) or {}
        return json.loads(props.get(REQUIRED_PROPERTY, "[]"))

    def partition_columns(self, name: str) -> list[str]:
        ident = self.identifier(name).replace("`", "")
        return [c.name for c in self.spark.catalog.listColumns(ident) if c.isPartition]

    # ------------------------------------------------------------------ lifecycle
    def _table_properties(self, name: str, columns: Sequence[str], required: Sequence[str]) -> str:
        props = {
            NAME_PROPERTY: name,
            COLUMNS_PROPERTY: json.dumps(list(columns)),
            REQUIRED_PROPERTY: json.dumps(list(required)),
        }
        return ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in props.items())

    def create(self, declaration: Declaration) -> None:
        """Create an empty destination from its declaration; required columns are recorded."""
        self._ensure_database(declaration.name)
        cols = ", ".join(f"{quote_name(c.name)} {c.data_type}" for c in declaration.columns)
        parts = declaration.partition_columns
        partitioned = f" PARTITIONED BY ({', '.join(quote_name(p) for p in parts)})" if parts else ""
        self.spark.sql(
            f"CREATE TABLE {self.identifier(declaration.name)} ({cols}) USING parquet{partitioned} "
            f"TBLPROPERTIES ({self._table_properties(declaration.name, declaration.column_names, declaration.required)})"
        )

    def create_from(
        self, name: str, batch: DataFrame, partition_columns: Sequence[str] = (), count: bool = False
    ) -> int | None:
        """Create a destination holding ``batch``, with the batch's columns.

        Returns its row count when ``count`` is set (one more pass), else None.
        """
        self._ensure_database(name)
        writer = batch.write.format("parquet").mode("errorifexists")
        if name.startswith(WORKING):
            writer = writer.option("compression", "zstd")
        if partition_columns:
            writer = writer.partitionBy(*partition_columns)
        writer.saveAsTable(self.identifier(name))
        self.spark.sql(
            f"ALTER TABLE {self.identifier(name)} SET TBLPROPERTIES "
            f"({self._table_properties(name, batch.columns, [])})"
        )
        return self.spark.table(self.identifier(name)).count() if count else None

    def drop(self, name: str) -> None:
        """Drop a destination and its stored rows."""
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {self.identifier(name)}")

    # ------------------------------------------------------------------ reads
    def read(self, name: str) -> DataFrame:
        """Every stored row, in declared column order."""
        if not self.exists(name):
            raise LookupError(f"destination {name!r} does not exist")
        # Writes from another session (a streaming micro-batch runs in its own) leave this
        # session's cached file listing stale; list the table's files again.
        self.spark.catalog.refreshTable(self.identifier(name))
        table = self.spark.table(self.identifier(name))
        return table.select(*[quote_name(c) for c in self.columns(name)])

    def stored(self, name: str) -> DataFrame:
        """The stored rows in the physical order of their columns."""
        return self.spark.table(self.identifier(name))

    # ------------------------------------------------------------------ writes
    def align(self, name: str, batch: DataFrame) -> DataFrame:
        """Batch columns by name in the table's physical order; missing ones null."""
        table = self.stored(name)
        exact = set(batch.columns)
        lower = {c.lower(): c for c in batch.columns}
        cols = []
        for field in table.schema.fields:
            src = field.name if field.name in exact else lower.get(field.name.lower())
            if src is None:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.col(quote_name(src)).cast(field.dataType).alias(field.name))
        return batch.select(*cols)

    def _balanced(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows of a partitioned destination, gathered by partition before a write, so that the
        number of files follows the data; adaptive execution splits large partitions."""
        columns = self.partition_columns(name)
        return rows.hint("rebalance", *map(quote_name, columns)) if columns else rows

    def insert(self, name: str, batch: DataFrame, overwrite: bool = False, partitions_only: bool = False) -> None:
        """Insert a checked batch by column name (no required-column check here).

        With ``overwrite``, every stored row is replaced (see :meth:`exchange`); with
        ``partitions_only`` as well, only the partitions the batch holds are (dynamic
        partition overwrite).
        """
        if overwrite and not (partitions_only and self.partition_columns(name)):
            self.exchange(name, batch)
            return
        aligned = self._balanced(name, self.align(name, batch))
        target = self.identifier(name)
        if not overwrite:
            aligned.write.insertInto(target)
            return
        # Which partitions an overwrite replaces is a session setting, read when the write
        # is planned; the batch's own session plans it (inside a streaming micro-batch it
        # is not the warehouse's session).  Writes that change it take turns.
        conf = aligned.sparkSession.conf
        key = "spark.sql.sources.partitionOverwriteMode"
        with _OVERWRITE_MODE_LOCK:
            previous = conf.get(key)
            conf.set(key, "dynamic")
            try:
                aligned.write.insertInto(target, overwrite=True)
            finally:
                conf.set(key, previous)

    def mark(self, name: str) -> str | None:
        """What the last exchange of a destination's content left as its mark."""
        return (self._properties(name) or {}).get(MARK_PROPERTY)

    def exchange(self, name: str, content: DataFrame, mark: str | None = None) -> None:
        """Replace everything a destination holds, and its ``mark`` along with it.

        The new content is written to a table of its own, which then takes the
        destination's name; only then are the old rows dropped.  If the write fails, the
        destination is as it was.  After a stop between the two renames, :meth:`exists`
        finds the old table under its other name and puts it back.
        """
        target, old = self.identifier(name), self.identifier(f"{name}{REPLACED}")
        fresh = self.identifier(f"{name}__fresh_{uuid.uuid4().hex[:12]}")
        properties = self._table_properties(name, self.columns(name), self.required(name))
        if mark is not None:
            properties += f", {_sql_string(MARK_PROPERTY)} = {_sql_string(mark)}"
        self.spark.sql(f"CREATE TABLE {fresh} LIKE {target} USING parquet TBLPROPERTIES ({properties})")
        try:
            self._balanced(name, self.align(name, content)).write.insertInto(fresh)
        except Exception:
            self.spark.sql(f"DROP TABLE {fresh}")
            raise
        self.spark.sql(f"DROP TABLE IF EXISTS {old}")
        self.spark.sql(f"ALTER TABLE {target} RENAME TO {old}")
        self.spark.sql(f"ALTER TABLE {fresh} RENAME TO {target}")
        self.spark.sql(f"DROP TABLE {old}")

    def write(
        self,
        name: str,
        batch: DataFrame,
        mode: str = "append",
        partition_columns: Sequence[str] | None = None,
    ) -> WriteOutcome:
        """Write a batch with a save mode; see the module docstring for the rules."""
        save_mode = normalize_mode(mode)
        if save_mode is None:
            return WriteOutcome(FAILED, detail=f"unknown write mode {mode!r}")
        exists = self.exists(name)
        if exists and save_mode == "ignore":
            return WriteOutcome(IGNORED)
        if exists and save_mode == "errorifexists":
            return WriteOutcome(FAILED, detail="destination exists")
        if not exists:
            if save_mode in ("append", "overwrite"):
                return WriteOutcome(MISSING_TARGET, detail=f"destination {name!r} does not exist")
            rows = self.create_from(name, batch, partition_columns or (), count=True)
            return WriteOutcome(WRITTEN, rows_written=rows, batch_rows=rows)
        if partition_columns is not None and list(partition_columns) != self.partition_columns(name):
            return WriteOutcome(FAILED, detail="partition columns differ from the declaration")
        rows, nulls = batch_stats(batch, self.required(name))
        if nulls:
            return WriteOutcome(REJECTED, batch_rows=rows, null_required=nulls, detail="null in a required column")
        self.insert(name, batch, overwrite=save_mode == "overwrite")
        return WriteOutcome(LOADED, rows_written=rows, batch_rows=rows)

    def replace_rows(self, name: str, batch: DataFrame, column: str, value: str) -> WriteOutcome:
        """Replace the stored rows whose ``column`` equals ``value`` with ``batch``.

        Other rows stay, and running it again gives the same result.  When ``column`` is a
        partition column of the destination, only that partition is rewritten (dynamic
        partition overwrite), so the cost follows the load, not the table.  Otherwise the
        whole table is written anew and exchanged (:meth:`exchange`); a stop at any point
        loses no row.
        """
        rows, nulls = batch_stats(batch, self.required(name))
        if nulls:
            return WriteOutcome(REJECTED, batch_rows=rows, null_required=nulls)
        if column in self.partition_columns(name):
            own = batch.where(F.col(quote_name(column)).eqNullSafe(F.lit(value)))
            self.insert(name, own, overwrite=True, partitions_only=True)
            return WriteOutcome(LOADED, rows_written=rows, batch_rows=rows)
        keep = self.read(name).where(~F.col(quote_name(column)).eqNullSafe(F.lit(value)))
        content = keep.unionByName(self.align(name, batch).select(*keep.columns))
        self.exchange(name, content)
        return WriteOutcome(LOADED, rows_written=rows, batch_rows=rows)


class BorrowedTables(Warehouse):
    """Destinations that the loader neither made nor can rename, and working tables of its own.

    An overwrite first writes the whole new content to a working table.  A failure up to there
    leaves every old row in place.  Then the destination takes the new content; if that breaks
    off, the next access to the destination finds the working table and completes the overwrite.
    Names that begin with ``loadcheck_runs.`` are working tables.
    """

    def __init__(self, spark: SparkSession, own: Warehouse | None = None):
        self.spark = spark
        self.own = own or Warehouse(spark, f"{ensure_checkpoint_dir(spark)}/loadcheck", "loadcheck")

    def found(self, name: str) -> bool:
        raise NotImplementedError

    def replace(self, name: str, content: DataFrame) -> None:
        """Overwrite a destination with rows in its own columns, whatever a stop may leave."""
        raise NotImplementedError

    def _pending(self, name: str) -> str:
        return f"{WORKING}pending_{hashlib.sha256(name.encode()).hexdigest()[:24]}"

    def _complete_overwrite(self, name: str) -> None:
        pending = self._pending(name)
        if self.own.exists(pending):
            self.replace(name, self.own.read(pending))
            self.own.drop(pending)

    def exchange(self, name: str, content: DataFrame) -> None:
        pending = self._pending(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.own.identifier(pending)}")
        self.own.create_from(pending, self.align(name, content))
        self._complete_overwrite(name)

    def exists(self, name: str) -> bool:
        if name.startswith(WORKING):
            return self.own.exists(name)
        if not self.found(name):
            return False
        self._complete_overwrite(name)
        return True

    def read(self, name: str) -> DataFrame:
        return self.own.read(name) if name.startswith(WORKING) else super().read(name)

    def create_from(self, name: str, batch: DataFrame, partition_columns: Sequence[str] = (), count: bool = False) -> int | None:
        if name.startswith(WORKING):
            return self.own.create_from(name, batch, partition_columns, count)
        return super().create_from(name, batch, partition_columns, count)

    def drop(self, name: str) -> None:
        if name.startswith(WORKING):
            self.own.drop(name)
        else:
            super().drop(name)


class CatalogTables(BorrowedTables):
    """Any tables of the session's catalog as destinations, whoever created them.

    A destination's name is the table's name, ``database.table`` or ``table``.  Its columns
    bind in the table's own order, and those that the catalog lists as not nullable are
    required.
    """

    def identifier(self, name: str) -> str:
        return ".".join(quote_name(part) for part in name.split("."))

    def found(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(name))

    def required(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.identifier(name)) if not c.nullable]

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.identifier(name)) if c.isPartition]

    def _ensure_database(self, name: str) -> None:
        """Databases of other owners are not created here."""

    def replace(self, name: str, content: DataFrame) -> None:
        """Spark's own overwrite, which keeps the table's format, location and properties."""
        self._balanced(name, content).write.insertInto(self.identifier(name), overwrite=True)
