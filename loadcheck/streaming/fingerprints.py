"""A per-load fingerprint kept up to date as rows are appended.

The stream carries appended destination rows in any batches and any order.  The rows of a
load are cut into blocks by their first column, in sort order, so a new row changes one block
only, and a load's fingerprint is put together from the summaries of its blocks.  Two tables
hold the state, both partitioned by micro-batch id and written with dynamic partition
overwrite, so a batch replayed after a stop replaces its own partitions instead of adding
to them:

1. the row store: every row the stream has seen, further partitioned by a hash of load and
   block;
2. the summary log: for each batch, a summary of every block the batch touched, computed
   again over the stored rows of those blocks, because a new row may fall anywhere in a
   block's sort order.  Only partitions that hold such blocks are read.

The current state takes the latest log entry of each block (``max_by`` over the batch id, a
partial aggregation) and merges them in order.  After the last batch it equals the
fingerprint of each load over the whole table: rows of one load arriving in several batches,
or a load appended twice, are all counted.  No table is read and overwritten by the same job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcheck.functions.text import column
from loadcheck.operators.fingerprint import block_summaries, joined_fingerprints
from loadcheck.warehouse import Warehouse

_BATCH, _BLOCK, _PART = "_lc_batch", "_lc_block", "_lc_bucket"
#: Hash partitions of the row store for each batch, and whole numbers (or days) in a block.
PARTS, BLOCK_NUMBERS, BLOCK_DAYS = 16, 4096, 31


def block_of(field: T.StructField) -> Column:
    """The block of a row by its first column: it never falls as the column's value grows."""
    value = column(field.name)
    if isinstance(field.dataType, T.IntegralType | T.DecimalType):
        return F.floor(value / BLOCK_NUMBERS).cast("long")
    if isinstance(field.dataType, T.DateType):
        return F.floor(F.unix_date(value) / BLOCK_DAYS).cast("long")
    if isinstance(field.dataType, T.StringType):
        return F.substring(value, 1, 4)
    return F.lit(0).cast("long")


def run_fingerprint_stream(
    spark: SparkSession,
    warehouse: Warehouse,
    source: str,
    progress: str,
    schema: T.StructType | None = None,
    key: str = "snapshot_id",
    name: str = "loadcheck_state.load_fingerprints",
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the stream over every file of ``source`` (Parquet appends), keeping per-load
    fingerprints; returns the current state: key, n_rows, fingerprint."""
    if schema is None:
        schema = spark.read.parquet(source).schema
    rows_name = f"{name}__rows"
    columns = schema.fieldNames()
    block = block_of(schema.fields[0])
    empty = spark.createDataFrame([], schema).withColumn(_BATCH, F.lit(0).cast("long")).withColumn(_BLOCK, block)
    if not warehouse.exists(rows_name):
        warehouse.create_from(rows_name, empty.withColumn(_PART, F.lit(0)), [_BATCH, _PART])
    if not warehouse.exists(name):
        counts = [F.lit(0).cast("long").alias(c) for c in ("n_rows", "h", "p")]
        warehouse.create_from(name, empty.select(column(key), _BLOCK, *counts, _BATCH), [_BATCH])

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(_BATCH, F.lit(batch_id).cast("long")).withColumn(_BLOCK, block)
        tagged = tagged.withColumn(_PART, F.pmod(F.xxhash64(column(key), _BLOCK), F.lit(PARTS)).cast("int"))
        warehouse.insert(rows_name, tagged, overwrite=True, partitions_only=True)
        stored = warehouse.read(rows_name)
        touched = stored.where(F.col(_BATCH) == batch_id).select(column(key).alias("_lc_k"), F.col(_BLOCK).alias("_lc_b"), _PART).distinct()
        parts = [r[0] for r in touched.select(_PART).distinct().collect()]
        same = column(key).eqNullSafe(F.col("_lc_k")) & F.col(_BLOCK).eqNullSafe(F.col("_lc_b"))
        rows = stored.where(F.col(_PART).isin(parts)).join(touched.drop(_PART), same, "left_semi")
        fresh = block_summaries(rows, columns, [key, _BLOCK]).withColumn(_BATCH, F.lit(batch_id).cast("long"))
        warehouse.insert(name, fresh, overwrite=True, partitions_only=True)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_state(warehouse, name, columns, key)


def current_state(warehouse: Warehouse, name: str, columns: list[str], key: str = "snapshot_id") -> DataFrame:
    """The fingerprint of each load id over ``columns``, from the latest summaries of its blocks."""
    latest = F.max_by(F.struct("n_rows", "h", "p"), F.col(_BATCH))
    blocks = warehouse.read(name).groupBy(column(key), _BLOCK).agg(latest.alias("s")).select(column(key), _BLOCK, "s.*")
    return joined_fingerprints(blocks, columns, [key], _BLOCK)
