"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcheck.session import scratch_dir

#: Rows that a task gathers in memory before it writes them, in bytes.
ROW_GROUP_BYTES = 16 << 20


def staged(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet to a fresh folder under the checkpoint folder and read it back.

    Later steps then read a stored table, so a lost executor costs only its own tasks, and
    nothing upstream is computed twice.
    """
    spark = df.sparkSession
    path = scratch_dir(spark)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
