"""The trie of conversation beginnings: which first turns conversations share, and what sharing saves.

A node of the trie is a distinct sequence of first turns, and its members are the conversations
that start with it. A conversation becomes a path, one fixed-width step for each turn, so that
all members of a node stand together once paths are sorted. Sorted paths are cut into shards at
splitter paths. A node whose members lie in several shards starts one of the splitters, so these
beginnings, the skeleton, are known before the data is dealt out. They are broadcast; each shard
finishes its other nodes in one pass over its sorted paths, and adds partial sums for the nodes of
the skeleton, which a small aggregation then puts together.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadcheck.llm.staging import staged

#: Bytes of a turn in a path: 16 of a digest of role and text, 4 for the number of code points.
STEP = 20
#: Distinct paths in a shard, on average, while that makes no more than MOST_SHARDS.
SHARD_PATHS, MOST_SHARDS = 5_000, 2_000
#: Turns that a splitter is cut to. With MOST_SHARDS, this bounds what is broadcast.
SPLITTER_TURNS = 64
#: Conversations whose ids are joined before they meet the others with the same turns.
ID_BLOCK = 512

_COUNTS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
_NODES = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary()), *[(c, pa.int64()) for c in _COUNTS], ("ends_sha256", pa.string())]
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) for each conversation; only digests of the texts are moved."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    step = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))
    steps = turns.select("conv_id", F.struct("turn", role.alias("role"), step.alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("step")), lambda s: s["step"])
    return steps.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _splitters(paths: DataFrame, shard_paths: int) -> list[bytes]:
    """Sorted beginnings of paths that cut them into shards of about equal size."""
    shards = min(MOST_SHARDS, -(-paths.count() // shard_paths))
    if shards < 2:
        return []
    start = F.substring("path", 1, STEP * SPLITTER_TURNS)
    chosen = paths.select("path").distinct().orderBy(F.xxhash64("path"), "path").limit(20 * shards).select(start.alias("path"))
    sample = sorted(bytes(r.path) for r in chosen.collect())
    return sorted({sample[k * len(sample) // shards] for k in range(1, shards)} - {b""})


@dataclass
class _Node:
    """An open node of one shard: the first `length` bytes of the path at hand.

    `key` is set for nodes of the skeleton. `waiting` has finished children, which lack its conv_id.
    """

    length: int
    key: bytes | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None
    waiting: list[list] = field(default_factory=list)


class _Shard:
    """One pass over the sorted paths of a shard. Rows of finished nodes gather in `done`."""

    def __init__(self, skeleton: set[bytes]):
        self.skeleton, self.done = skeleton, []
        self.path = b""
        self.open = [_Node(0, b"")]

    def add(self, path: bytes, n_convs: int, conv_id: int, ids: str) -> None:
        same, last = 0, self.path
        while same < len(last) and last[same : same + STEP] == path[same : same + STEP]:
            same += STEP
        self.close(same)
        self.path = path
        for end in range(same + STEP, len(path) + 1, STEP):
            key = path[:end] if end <= STEP * SPLITTER_TURNS else None
            self.open.append(_Node(end, key if key in self.skeleton else None))
        node = self.open[-1]
        node.n_convs += n_convs
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        if node.ends is None:
            node.ends = hashlib.sha256(ids.encode())
        else:
            node.ends.update(f",{ids}".encode())

    def close(self, length: int) -> None:
        """Finish the open nodes of more than `length` bytes."""
        while self.open[-1].length > length:
            node = self.open.pop()
            self._finish(node, self.open[-1])

    def end(self) -> None:
        self.close(0)
        root = self.open.pop()
        self._finish(root, None)

    def _finish(self, node: _Node, above: _Node | None) -> None:
        if node.key is None:
            node.n_leaves += node.n_children == 0
            node.saved += (node.n_convs - 1) * int.from_bytes(self.path[node.length - 4 : node.length])
        ends = node.ends.hexdigest() if node.ends else None
        row = [node.key, None, node.conv_id, node.length // STEP, None]
        row += [node.n_convs, node.n_children, node.n_leaves, node.saved, ends]
        for child in node.waiting:
            child[4] = node.conv_id
        self.done += node.waiting
        if above is not None:
            above.n_convs += node.n_convs
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            above.n_leaves += node.n_leaves
            above.saved += node.saved
            above.n_children += node.key is None
        if node.key is not None:
            self.done.append(row)
        elif above.key is not None:
            row[1] = above.key
            self.done.append(row)
        else:
            above.waiting.append(row)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    `turns` has conv_id, turn, role and text; turns are sorted by turn, null first, those with
    equal numbers by role and then by a digest of the text. A null role or text counts as empty.
    Rows without a conv_id are left out, other columns ignored. `conversations` may name more
    conv_ids, which count even if they have no turns. Without conversations there are no nodes.

    Returns conv_id (the smallest member; with depth it identifies the node), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless nodes in the subtree),
    saved (code points that the subtree needn't repeat: for each node, those of its last text for
    each member but one) and ends_sha256 (of the ids of the conversations that end here,
    ascending, joined by commas).

    The digests of one conversation's turns must fit in a row.
    """
    spark = turns.sparkSession
    paths = staged(conversation_paths(turns, conversations))
    splitters = _splitters(paths, shard_paths)
    skeleton = {s[:end] for s in splitters for end in range(0, len(s) + 1, STEP)} | {b""}
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(shared.value[0], path.as_py()) for path in batch.column("path")]
            yield batch.append_column("shard", pa.array(shards, pa.int32()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = None, None

        def rows(of: _Shard) -> pa.RecordBatch:
            columns, of.done = zip(*of.done, strict=True), []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES, strict=True)], schema=_NODES)

        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != current:
                    if shard:
                        shard.end()
                        yield rows(shard)
                    current, shard = row["shard"], _Shard(shared.value[1])
                shard.add(row["path"], row["n_convs"], row["conv_id"], row["ids"])
                if len(shard.done) >= 10_000:
                    yield rows(shard)
        if shard:
            shard.end()
            yield rows(shard)

    # Conversations with the same turns come to their shard as blocks of joined ids.
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    placed = blocks.mapInArrow(place, "path binary, block long, n_convs long, conv_id long, ids string, shard int")
    sorted_shards = placed.repartition("shard").sortWithinPartitions("shard", "path", "block")
    nodes = staged(sorted_shards.mapInArrow(finish, from_arrow_schema(_NODES)))

    whole = _reduced(nodes.where("key is not null"))
    others = nodes.where("key is null").drop("key")
    # The skeleton is no larger than its splitters allow.
    above = F.broadcast(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above")))
    others = others.join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    found = others.select(columns).unionByName(whole.select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def _reduced(partial: DataFrame) -> DataFrame:
    """Nodes of the skeleton from the partial sums that the shards have for them.

    The shards' sums cover all nodes below that are not in the skeleton. What the nodes of the
    skeleton add themselves is known only here, and is handed to all that lie above them.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    nodes = partial.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    nodes = staged(nodes.withColumn("parent_key", F.expr(f"if(depth > 0, substring(key, 1, length(key) - {STEP}), null)")))
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("_more"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.expr("n_children + coalesce(_more, 0)"))
    chars = F.conv(F.hex(F.expr("substring(key, -4, 4)")), 16, 10).cast("long")
    own = nodes.select(
        F.explode(F.expr(f"transform(sequence(0, depth), d -> substring(key, 1, int(d * {STEP})))")).alias("key"),
        F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * chars).otherwise(0).alias("saved"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
    )
    own = own.groupBy("key").agg(F.sum("saved").alias("_saved"), F.sum("n_leaves").alias("_leaves"))
    above = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(own, "key").join(above, "parent_key", "left")
    return nodes.withColumn("saved", F.expr("saved + _saved")).withColumn("n_leaves", F.expr("n_leaves + _leaves"))
