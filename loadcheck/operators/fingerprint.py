"""Table fingerprint: an exact, order-sensitive 32-bit hash of a whole table.

The text of a table over hashed columns C and sort keys K is the names of C joined by
``_``, followed directly by the row text (:func:`loadcheck.functions.text.row_text`) of
every row in ascending order of K (nulls first), ties ordered by the row text itself,
nothing between rows.  The fingerprint is that text's JVM ``String.hashCode``: the sum of
``t[i] * 31 ** (n - 1 - i)`` modulo 2**32 over its UTF-16 code units, read as a signed int.
Ordering ties by the row text makes the result the same for any partitioning and any
stored order, wherever the keys alone would leave it undefined.

The text is never built.  The plan is:

1. a global sort on (group, K, row text): a range-partitioned shuffle, which also splits a
   hot key across partitions because the row text is part of the range bounds.  Where K holds
   all of C, rows with equal keys have equal texts; then only the keys are shuffled, and the
   text is made after the sort;
2. ``mapInArrow`` over the sorted partitions: each Arrow batch is reduced with vectorized
   NumPy to polynomial summaries ``(h, p)`` per group segment (see
   :mod:`loadcheck.functions.polyhash`), and a partition emits one summary per group it
   holds, tagged with its partition and place;
3. an aggregation that merges each group's summaries in that order, starting from the
   summary of the header, with ``aggregate(array_sort(collect_list(...)))``.  A group has
   one summary per partition it spans, so nothing proportional to the rows meets in one
   place: the global fingerprint merges one 16-byte summary per partition.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcheck.functions import polyhash
from loadcheck.functions.text import column, header_text, quote_name, row_text

# Ship the hashing code to Python workers by value: they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[polyhash.__name__])

TEXT = "_lc_text"
ORDER = ("_lc_part", "_lc_batch", "_lc_seg")
#: Types whose values have equal texts where they sort alike.
EXACT_TYPES = (T.StringType, T.IntegralType, T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def _summaries(n_groups: int):
    """The per-partition function for mapInArrow; groups are the first n_groups columns.

    Batches of a partition arrive in sort order.  Each batch is reduced to one summary
    per group segment with vectorized NumPy; a group that goes on into the next batch is
    carried and merged, so a partition emits one summary per group it holds (one in all
    without groups), whatever its row count.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        names = [f"_lc_g{g}" for g in range(n_groups)] + [*ORDER, "n", "h", "p"]
        carried = None  # (key tuple, n, h, p)
        seq = 0
        schema = None

        def emit(items):
            nonlocal seq
            cols = [[item[0][g] for item in items] for g in range(n_groups)]
            arrays = [pa.array(c, type=schema.field(g).type) for g, c in enumerate(cols)]
            arrays += [
                pa.array([part] * len(items), type=pa.int32()),
                pa.array(list(range(seq, seq + len(items))), type=pa.int32()),
                pa.array([0] * len(items), type=pa.int32()),
                pa.array([item[1] for item in items], type=pa.int64()),
                pa.array([item[2] for item in items], type=pa.int64()),
                pa.array([item[3] for item in items], type=pa.int64()),
            ]
            seq += len(items)
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            schema = batch.schema
            starts = np.zeros(1, dtype=np.int64)
            if n_groups:
                change = np.zeros(n, dtype=bool)
                for g in range(n_groups):
                    values = batch.column(g).to_pandas()
                    shifted = values.shift(1)
                    differs = (values != shifted) & ~(values.isna() & shifted.isna())
                    change |= differs.to_numpy(dtype=bool)
                change[0] = True
                starts = np.flatnonzero(change).astype(np.int64)
            h, p = polyhash.segment_summaries(batch.column(n_groups), starts)
            ends = np.append(starts[1:], n)
            keys = [batch.column(g).take(pa.array(starts)).to_pylist() for g in range(n_groups)]
            segments = [
                (tuple(k[i] for k in keys), int(ends[i] - starts[i]), int(h[i]), int(p[i])) for i in range(len(starts))
            ]
            done = []
            for segment in segments:
                if carried is not None and carried[0] == segment[0]:
                    merged = polyhash.merge((carried[2], carried[3]), (segment[2], segment[3]))
                    carried = (segment[0], carried[1] + segment[1], merged[0], merged[1])
                else:
                    if carried is not None:
                        done.append(carried)
                    carried = segment
            if done:
                yield emit(done)
        if carried is not None:
            yield emit([carried])

    return run


def merged_summaries(header: str, order: Sequence[str] = ORDER) -> F.Column:
    """The summary ``(h, p)`` of a header followed by a group's summaries in ``order``."""
    h0, p0 = polyhash.text_summary(header)
    step = (
        "named_struct('h', CAST(pmod(CAST(acc.h AS DECIMAL(20,0)) * CAST(x.p AS DECIMAL(20,0)) + x.h, "
        "4294967296) AS BIGINT), 'p', CAST(pmod(CAST(acc.p AS DECIMAL(20,0)) * CAST(x.p AS DECIMAL(20,0)), "
        "4294967296) AS BIGINT))"
    )
    return F.expr(
        f"aggregate(array_sort(collect_list(struct({', '.join(order)}, h, p))), "
        f"named_struct('h', CAST({h0} AS BIGINT), 'p', CAST({p0} AS BIGINT)), (acc, x) -> {step})"
    )


def signed(h: F.Column) -> F.Column:
    return F.when(h >= F.lit(2**31), h - F.lit(2**32)).otherwise(h).cast("int")


def _text_follows(df: DataFrame, names: Sequence[str], keys: Sequence[str]) -> bool:
    """Whether rows with equal sort keys have equal texts. Zero and minus zero sort alike, but read differently."""
    return set(names) <= set(keys) and all(isinstance(df.schema[n].dataType, EXACT_TYPES) for n in names)


def _partition_summaries(df: DataFrame, names: Sequence[str], keys: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Summaries of the sorted rows: one for each group in each partition that holds rows of it."""
    for n in [*names, *keys, *groups]:
        if n not in df.columns:
            raise ValueError(f"no column {n!r}")
    group_names = [f"_lc_g{i}" for i in range(len(groups))]
    key_names = {k: f"_lc_k{i}" for i, k in enumerate(dict.fromkeys(keys))}
    kept = [column(n).alias(a) for n, a in [*zip(groups, group_names, strict=True), *key_names.items()]]
    text_follows = _text_follows(df, names, keys)
    staged = df.select(*kept) if text_follows else df.select(*kept, row_text(df, names).alias(TEXT))
    ordered = staged.orderBy(*[F.col(c).asc_nulls_first() for c in staged.columns])
    text = row_text(ordered, [key_names[n] for n in names]).alias(TEXT) if text_follows else TEXT
    texts = ordered.select(*group_names, text)
    summary_schema = T.StructType(
        [T.StructField(g, staged.schema[g].dataType) for g in group_names]
        + [T.StructField(c, T.IntegerType()) for c in ORDER]
        + [T.StructField(c, T.LongType()) for c in ("n", "h", "p")]
    )
    return texts.mapInArrow(_summaries(len(groups)), summary_schema)


def fingerprint(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Fingerprint of ``df`` over hashed ``columns`` (default all) sorted on ``order_by``
    (default the hashed columns).

    Without ``by``: one row ``fingerprint int``; an empty table hashes its header alone.
    With ``by``: one row per group, ``by`` columns, ``n_rows`` and ``fingerprint``, each
    group hashed as its own table.  Names must match ``df``'s columns exactly.
    """
    names = list(columns) if columns is not None else list(df.columns)
    keys = list(order_by) if order_by is not None else names
    if not names:
        raise ValueError("fingerprint needs at least one hashed column")
    if not keys:
        raise ValueError("fingerprint needs at least one sort key")
    summaries = _partition_summaries(df, names, keys, by or [])
    merged = merged_summaries(header_text(names))["h"]
    if not by:
        return summaries.agg(merged.alias("_lc_h")).select(signed(F.col("_lc_h")).alias("fingerprint"))
    grouped = summaries.groupBy(*[F.col(f"_lc_g{i}").alias(g) for i, g in enumerate(by)])
    return grouped.agg(F.sum("n").alias("n_rows"), merged.alias("_lc_h")).select(
        *map(column, by), "n_rows", signed(F.col("_lc_h")).alias("fingerprint")
    )


def block_summaries(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """What :func:`joined_fingerprints` needs of each block of rows: ``by`` columns, ``n_rows``, ``h``, ``p``.

    Rows are sorted on ``columns``, which are hashed as well.
    """
    grouped = _partition_summaries(df, columns, columns, by).groupBy(*[F.col(f"_lc_g{i}").alias(g) for i, g in enumerate(by)])
    return grouped.agg(F.sum("n").alias("n_rows"), merged_summaries("").alias("_lc_s")).select(*map(column, by), "n_rows", "_lc_s.h", "_lc_s.p")


def joined_fingerprints(blocks: DataFrame, columns: Sequence[str], by: Sequence[str], block: str) -> DataFrame:
    """Fingerprints of the groups ``by`` from the summaries of their blocks, without their rows.

    Blocks follow each other in ascending order of the column ``block``, null first.
    """
    order = [f"{quote_name(block)} IS NOT NULL", quote_name(block)]
    found = blocks.groupBy(*map(column, by)).agg(F.sum("n_rows").alias("n_rows"), merged_summaries(header_text(columns), order)["h"].alias("_lc_h"))
    return found.select(*map(column, by), "n_rows", signed(F.col("_lc_h")).alias("fingerprint"))


def fingerprint_value(df: DataFrame, columns=None, order_by=None) -> int:
    """The fingerprint as a Python int (one small action)."""
    return fingerprint(df, columns, order_by).collect()[0]["fingerprint"]
