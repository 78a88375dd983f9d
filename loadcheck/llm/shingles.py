"""Exact Jaccard join of documents on their word n-grams.

Two documents whose sets of shingles are similar differ in few shingles. Every shingle
belongs, by its hash, to one of somewhat more segments than the two sets can differ in, so
some segment holds the same subset of both (the pigeonhole principle). Equal subsets find the
candidates, and whole sets decide.

* Sets are compared within bands of sizes, since the possible difference grows with size.
* Segments of double width also match when one shingle more or less lies in them: their
  subsets are listed along with all that lack one shingle. They cost more entries than two
  plain segments, but almost never match by chance.
* Some plain segments may be spared: each set leaves out those with the fewest shingles that
  are rare in the corpus, which match the most sets by chance.
* How many segments of either kind a band has follows from the number of sets in it, at the
  least expected cost. Costs steer the work only: the result is the same for any choice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.llm.components import components
from loadcheck.llm.crf import ranges
from loadcheck.llm.spans import Texts, hashes, map_batches, mix, text_slices, words
from loadcheck.llm.staging import staged

#: Counters in a sketch; see `far_apart`.
SKETCH = 64
#: Parity bits of a set, in 64-bit words; see `_differing_bits`.
PARITY_WORDS = 8
#: Frequent shingles that steer the choice of segments, at most.
FREQUENT = 200_000
#: Ids of documents that are sent to every worker at most; more are joined by a shuffle.
SENT_IDS = 1_000_000
#: One document of so many is looked at for entries that very many sets share; an entry found so
#: often there is dealt out to many tasks. MOST_HOT bounds what is broadcast.
HOT_SAMPLE, HOT_FINDS, MOST_HOT = 32, 1_000, 100_000
#: What one false candidate costs, in entries of the index.
CANDIDATE_COST = 30.0
#: The part of a set that is assumed to be frequent in the corpus (passages that many share).
FREQUENT_SHARE = 1 / 3


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, ascending, and where each text's begin."""
    starts, ends, first = words(texts)
    word = hashes(texts.data, starts, ends, lower=True)
    count = np.diff(first)
    sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    at = ranges(first[:-1], sizes)
    codes = np.zeros(len(at), np.uint64)
    left = np.repeat(first[1:], sizes) - at
    for k in range(width):
        there = left > k
        codes[there] = mix(codes[there] * np.uint64(31) + word[at[there] + k] + np.uint64(k + 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        codes[a:b].sort()
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return codes[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def set_codes(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    return mix(_sums(mix(codes ^ np.uint64(0xA5A5)), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class Band:
    """Pairs whose smaller set has `low` to `high` shingles: plain segments, how many of them
    each set spares, and double segments with one-deletion neighbourhoods."""

    low: int
    high: int
    plain: int
    spared: int
    double: int


def _expected_cost(size: float, sets: int, plain: int, spared: int, double: int) -> float:
    """Index entries and chance matches of one set among so many, if shingles fall evenly.

    Segments without a rare shingle match by chance."""
    each = size / (plain + 2 * double)
    rare = each * (1 - FREQUENT_SHARE)
    empty = math.exp(-rare)
    mean, over, chance = plain * empty, plain * empty - spared, math.exp(-plain * empty)
    for x in range(spared):  # the expected number of empty segments beyond the spared ones
        over += (spared - x) * chance
        chance *= mean / (x + 1)
    nearly = math.exp(-2 * rare) * (1 + 2 * rare)
    matches = sets * (max(over, 0.0) * empty + double * nearly**2)
    return plain - spared + double * (1 + 2 * each) + CANDIDATE_COST * matches


def allocate(sizes: dict[int, int], percent: int) -> list[Band]:
    """Choose each band's segments; `sizes` has the number of sets by size (in rough steps)."""
    bands, low, largest = [], 1, max(sizes, default=0)
    while low <= largest:
        high = max(low, int(low * 1.4))
        apart = (100 - percent) * high // percent
        if apart:
            sets = sum(n for size, n in sizes.items() if low <= size <= high * 100 / percent)
            spares = sorted({0, 1, 2, *(apart * k // 16 for k in range(1, 9))})
            choices = [(apart + 1 + spared - 2 * double, spared, double) for spared in spares for double in range(min(apart + 1 + spared, 12) // 2 + 1)]
            choices = [c for c in choices if c[0] >= c[1]]
            bands.append(Band(low, high, *min(choices, key=lambda c: _expected_cost((low + high) / 2, sets, *c))))
        low = high + 1
    return bands


def index_entries(codes: np.ndarray, bounds: np.ndarray, bands: list[Band], percent: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries of all sets as (number of the set, entry); similar sets share one at least."""
    sizes, owners, entries = np.diff(bounds), [], []
    known = np.zeros(len(codes), bool)
    if len(frequent):
        known = frequent[np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)] == codes
    for number, band in enumerate(bands, 1):
        mine = np.flatnonzero((sizes >= band.low) & (sizes * percent <= band.high * 100))
        if not len(mine):
            continue
        at = ranges(bounds[mine], sizes[mine])
        value = mix(codes[at] + np.uint64(number))
        segments, wide = band.plain + band.double, band.plain + 2 * band.double
        segment = ((value >> np.uint64(32)) * np.uint64(wide) >> np.uint64(32)).astype(np.int64)
        segment = np.where(segment < band.plain, segment, band.plain + (segment - band.plain) // 2)
        slot = np.repeat(np.arange(len(mine)), sizes[mine]) * segments + segment
        value = mix(value)
        sums = np.zeros(len(mine) * segments, np.uint64)
        np.add.at(sums, slot, value)
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(number << 32))
        if band.plain:
            whole = mix(sums.reshape(-1, segments)[:, : band.plain] + salt[: band.plain])
            if band.spared:
                rare = np.bincount(slot, ~known[at], len(sums)).reshape(-1, segments)[:, : band.plain]
                rank = (np.minimum(rare, 60_000).astype(np.uint64) << np.uint64(48)) | (whole >> np.uint64(16))
                kept = np.argpartition(rank, band.spared, axis=1)[:, band.spared :] if band.spared < band.plain else np.zeros((len(mine), 0), np.int64)
                whole = np.take_along_axis(whole, kept, axis=1)
            owners.append(np.repeat(mine, whole.shape[1]))
            entries.append(whole.ravel())
        if band.double:
            inner = np.flatnonzero(segment >= band.plain)
            lacking = mix(sums[slot[inner]] - value[inner] + salt[segment[inner]])
            full = mix(sums.reshape(-1, segments)[:, band.plain :] + salt[band.plain :])
            owners += [mine[slot[inner] // segments], np.repeat(mine, band.double)]
            entries += [lacking, full.ravel()]
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(entries).view(np.int64)


def far_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A lower bound of how many shingles two sets differ in, from their sketches: the counts
    of shingles by part of the hash range differ by as many at least."""
    return np.abs(a.astype(np.int16) - b.astype(np.int16)).sum(axis=1)


def _differing_bits() -> str:
    """SQL for another lower bound, cheap enough for a join condition. Each bit tells whether
    an odd number of shingles falls into its part of the hash range, so one shingle more or
    less changes one bit."""
    return " + ".join(f"bit_count(get(pa, {k}) ^ get(pb, {k}))" for k in range(PARITY_WORDS))


def describe(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, the set's number (node), its sketch and parity, and on one row of every few
    hundred the shingles that are frequent among them."""

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batch.column("text")):
            codes, bounds = shingle_sets(texts, width)
            own = np.repeat(np.arange(len(texts)), np.diff(bounds))
            counts = np.bincount(own * SKETCH + (codes >> np.uint64(58)).astype(np.int64), minlength=len(texts) * SKETCH)
            sketch = np.minimum(counts, 255).astype(np.uint8).tobytes()
            bits = PARITY_WORDS * 64
            odd = np.bincount(own * bits + (codes & np.uint64(bits - 1)).astype(np.int64), minlength=len(texts) * bits) % 2
            parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
            distinct, times = np.unique(codes, return_counts=True)
            frequent = distinct[times >= max(4, len(texts) // 50)].view(np.int64)
            columns = [
                batch.column("doc_id").slice(texts.first, len(texts)),
                pa.array(np.diff(bounds), pa.int64()),
                pa.array(set_codes(codes, bounds)),
                pa.array([sketch[i : i + SKETCH] for i in range(0, len(sketch), SKETCH)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * PARITY_WORDS, pa.int32()), pa.array(parity)),
                pa.array([frequent] + [None] * (len(texts) - 1), pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "sketch", "parity", "frequent"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), each, f"doc_id {kind}, n_shingles long, node long, sketch binary, parity array<long>, frequent array<long>")


def _index(docs: DataFrame, width: int, percent: int, bands: list[Band], frequent: np.ndarray, hot: np.ndarray) -> DataFrame:
    """(entry, node, spread) for each entry of each document's set; `spread` is 0, or the node where the entry is hot."""
    shared = docs.sparkSession.sparkContext.broadcast((bands, frequent, hot))

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batch.column("text")):
            codes, bounds = shingle_sets(texts, width)
            bands, frequent, hot = shared.value
            owner, entry = index_entries(codes, bounds, bands, percent, frequent)
            node, spread = set_codes(codes, bounds)[owner], np.zeros(len(entry), np.int64)
            if len(hot):
                spread = np.where(hot[np.minimum(np.searchsorted(hot, entry), len(hot) - 1)] == entry, node, 0)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (entry, node, spread)], ["entry", "node", "spread"])

    return map_batches(docs.select("text"), each, "entry long, node long, spread long")


def _shared_entries(docs: DataFrame, width: int, percent: int, bands: list[Band], frequent: np.ndarray) -> DataFrame:
    """(entry, node), each once, for the entries that several sets share.

    All sets of an entry meet in one task to tell whether there are several. Hot entries needn't:
    they are kept unseen, and which entries count as hot changes the work, but not the result."""
    few = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(HOT_SAMPLE)) == 0)
    found = _index(few, width, percent, bands, frequent, np.zeros(0, np.int64)).groupBy("entry").count()
    hot = found.where(F.col("count") >= HOT_FINDS).orderBy(F.desc("count"), "entry").limit(MOST_HOT)
    hot = np.sort(np.array([r.entry for r in hot.collect()], np.int64))
    together = Window.partitionBy("entry", "spread")
    several = (F.min("node").over(together) != F.max("node").over(together)) | (F.col("spread") != 0)
    index = _index(docs, width, percent, bands, frequent, hot).withColumn("several", several)
    return staged(index.where("several").select("entry", "node").distinct())


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose whole sets are similar enough."""

    def near(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("sa", "sb"))
        close = far_apart(a, b) * (100 + percent) <= (100 - percent) * size
        yield batch.select(["a", "b"]).filter(pa.array(close))

    for end in ("a", "b"):
        side = nodes.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n{end}"), F.col("sketch").alias(f"s{end}"))
        pairs = pairs.join(side, end)
    pairs = pairs.where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
    pairs = staged(map_batches(pairs.select("a", "b", "na", "nb", "sa", "sb"), near, "a long, b long"))
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    needed = staged(needed.join(nodes.select("node", "doc_id"), "node").select("doc_id"))
    if needed.count() <= SENT_IDS:
        needed = F.broadcast(needed)

    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batch.column("text")):
            codes, bounds = shingle_sets(texts, width)
            values = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(set_codes(codes, bounds)), values], ["node", "codes"])

    whole = map_batches(docs.join(needed, "doc_id", "left_semi").select("text"), sets, "node long, codes array<long>")
    whole = staged(whole.dropDuplicates(["node"]))
    for end in ("a", "b"):
        pairs = pairs.join(whole.select(F.col("node").alias(end), F.col("codes").alias(f"c{end}")), end)
    common = F.size(F.array_intersect("ca", "cb"))
    return pairs.where(100 * common >= percent * (F.size("ca") + F.size("cb") - common)).select("a", "b")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if their sets' intersection is at least `percent` hundredths of
    their union. A set has the distinct runs of `width` words (white space is ASCII's, A-Z
    count as a-z); a shorter text is one shingle. Returns doc_id, n_shingles and component_id,
    the smallest doc_id of the group. A null, empty or blank text has no shingles and a group
    of its own. Other columns of `docs` are ignored; repeated rows are kept.

    Groups of thousands of near copies don't cost all their pairs: first everything that
    shares an entry is compared with one set only, in a few rounds; what is linked by then
    needs no further comparison, and only pairs from different groups are left to compare.
    """
    docs = docs.select("doc_id", "text")
    described = staged(describe(docs, width))
    nodes = staged(
        described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "parity")])
    )
    step = F.floor(F.pow(2.0, F.floor(F.log2("n_shingles") * 8) / 8))
    # Each step counts at its largest size, so the bands reach up to the largest set.
    sizes = {r.size: r.sets for r in nodes.groupBy(step).agg(F.max("n_shingles").alias("size"), F.count("*").alias("sets")).collect()}
    frequent = described.select(F.explode("frequent").alias("code")).groupBy("code").count().orderBy(F.desc("count"), "code").limit(FREQUENT)
    frequent = np.sort(np.array([r.code for r in frequent.collect()], np.int64).view(np.uint64))
    bands = allocate(sizes, percent)
    shared = _shared_entries(docs, width, percent, bands, frequent)
    shared = _apart(shared.withColumn("root", F.col("node")), 0)
    links = None
    for turn in range(3):
        pairs = shared.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        found = _similar(pairs.where("a != b").distinct(), nodes, docs, width, percent)
        links = staged(found if links is None else found.unionByName(links))
        group = staged(components(links))
        rooted = shared.select("entry", "node").join(group, "node", "left")
        shared = _apart(rooted.withColumn("root", F.coalesce("root", "node")), turn + 1)
    shared = shared.join(nodes.select("node", "n_shingles", "parity"), "node")
    left, right = (shared.select("entry", *[F.col(c).alias(f"{c[0]}{end}") for c in ("node", "root", "parity")], F.col("n_shingles").alias(f"size_{end}")) for end in ("a", "b"))
    close = f"({_differing_bits()}) * {100 + percent} <= {100 - percent} * (size_a + size_b)"
    pairs = left.alias("a").join(right.alias("b"), F.expr(f"a.entry = b.entry and na < nb and ra != rb and {close}"))
    pairs = pairs.select(F.col("na").alias("a"), F.col("nb").alias("b")).distinct()
    group = components(_similar(pairs, nodes, docs, width, percent).unionByName(links))
    nodes = nodes.select("node", "doc_id").join(group, "node", "left").withColumn("root", F.coalesce("root", "node"))
    nodes = staged(nodes)
    first = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    member = nodes.join(first, "root").select("node", "component_id")
    joined = described.withColumn("node", F.expr("if(n_shingles > 0, node, null)")).join(member, "node", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _apart(shared: DataFrame, turn: int) -> DataFrame:
    """Index entries that hold sets of different groups (root), each with one of its sets (hub).

    Entries are summed up where they lie and then joined, so one that very many sets share can be split.
    """
    hub = F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node"))["node"].alias("hub")
    entries = shared.groupBy("entry").agg(hub, F.min("root").alias("_first"), F.max("root").alias("_last"))
    return staged(shared.join(entries.where("_first != _last").select("entry", "hub"), "entry"))
