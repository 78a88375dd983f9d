"""Packing tokenized documents into training sequences of a fixed capacity.

Harmonic packing: a piece whose length lies in (capacity/(k+1), capacity/k] belongs to class
k, and k pieces of a class fill one sequence. Whether two pieces share a sequence depends on
their class and position alone, so every worker fills its own sequences without looking at
the others. Documents may be cut: whole sequences, halves, quarters and eighths are cut off
first, which waste nothing, so only a rest under an eighth can leave padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.llm.spans import map_batches, text_slices
from loadcheck.llm.staging import staged
from loadcheck.llm.tokens import encoder

#: Pieces that one bucket holds on average; each bucket fills its sequences by itself.
BUCKET_PIECES = 100_000
PIECE_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long"


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """The lengths of the pieces of a document with so many tokens, in order."""
    whole, rest = divmod(tokens, capacity)
    lengths = [capacity] * whole
    for part in (capacity // 2, capacity // 4, capacity // 8):
        if part and rest >= part:
            lengths.append(part)
            rest -= part
    return lengths + [rest] * (rest > 0)


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Token pieces of every document: doc_id, start, length, ids_crc32, doc_tokens (and ids).

    `vocabulary` is the path of a `tokenizers` JSON file that every worker can read. Each
    document is its text's ids and then `end_id`; a null or empty text is `end_id` alone.
    ids_crc32 covers the piece's ids as little-endian 32-bit numbers. A repeated or null
    doc_id is no problem: rows are never joined or merged.
    """

    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batch.column("text")):
            ids, offsets = encoder(vocabulary).encode(texts)
            rows, starts, lengths, sums, totals, kept = [], [], [], [], [], []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                own, at = np.append(ids[a:b], np.uint32(end_id)).astype("<u4"), 0
                for length in cut_lengths(len(own), capacity):
                    piece = own[at : at + length]
                    rows.append(texts.first + row)
                    starts.append(at)
                    lengths.append(length)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(own))
                    if keep_ids:
                        kept.append(piece.astype(np.int32))
                    at += length
            columns = [batch.column("doc_id").take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE_COLUMNS}" + ", ids array<int>" * keep_ids
    return map_batches(docs.select("doc_id", "text"), pieces, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece its sequence_id and its offset there; offsets have no gaps.

    `pieces` is stored once, since its size decides the number of buckets. Pieces that don't
    fill a sequence of their class (under `capacity` tokens for each class and bucket) are
    packed together, longest first. Repeated rows keep places of their own. No rows give no
    sequences.
    """
    columns = pieces.columns
    pieces = staged(pieces)
    buckets = 1 + pieces.count() // BUCKET_PIECES
    own = Window.partitionBy("_bucket", "_class")
    placed = (
        pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
        .withColumn("_class", F.floor(capacity / F.col("length")))
        .withColumn("_place", F.row_number().over(own.orderBy("doc_id", "start", "ids_crc32")) - 1)
        .withColumn("_full", F.floor(F.count("*").over(own) / F.col("_class")))
        .withColumn("_bin", F.floor(F.col("_place") / F.col("_class")))
    )
    in_bin = Window.partitionBy("_bucket", "_class", "_bin").orderBy("_place")
    bucket_start = F.col("_bucket") * F.lit(1 << 32)
    full = placed.where("_bin < _full").select(
        *columns,
        (bucket_start + F.col("_class") * (1 << 20) + F.col("_bin")).alias("sequence_id"),
        (F.sum("length").over(in_bin) - F.col("length")).alias("offset"),
    )
    rest = placed.where("_bin >= _full").withColumn("sequence_id", bucket_start).select("_bucket", *columns, "sequence_id")

    def together(group):
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        room: list[int] = []
        open_from, bins, offsets = 0, [], []
        for length in group["length"]:
            k = next((i for i in range(open_from, len(room)) if room[i] >= length), len(room))
            if k == len(room):
                room.append(capacity)
            bins.append(k)
            offsets.append(capacity - room[k])
            room[k] -= length
            while open_from < len(room) and not room[open_from]:
                open_from += 1
        return group.assign(sequence_id=group["sequence_id"] + bins, offset=offsets)[[*columns, "sequence_id", "offset"]]

    return full.unionByName(rest.groupBy("_bucket").applyInPandas(together, full.schema))
