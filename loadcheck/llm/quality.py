"""Document quality from the labels of a text's lines.

A linear-chain conditional random field labels every line good or bad. A line is described
by its own shape (how long it is; its share of capitals, digits, symbols and repeated words;
whether the line occurred before) and by that of the lines around it. A document's score is
the mean probability of its lines to be good, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcheck.llm.crf import ChainModel, Items, fit, joined
from loadcheck.llm.spans import Texts, hashes, map_batches, text_slices, words
from loadcheck.llm.tokens import LETTER, NUMBER, OTHER, byte_classes

#: Labelled rows that training reads at most.
SAMPLE_ROWS = 3000
#: Steps into which each measure of a line is divided.
STEPS = 24
MEASURES = 10


def _steps(shares: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 as step numbers, finer towards 0."""
    return np.minimum(np.sqrt(np.clip(shares, 0, 1)) * (STEPS - 1), STEPS - 1).astype(np.int64)


def line_items(texts: Texts) -> tuple[Items, np.ndarray, np.ndarray]:
    """Features of all lines (a text has one at least), the text of each, and their bytes."""
    data = texts.data
    breaks = np.flatnonzero(data == 10) + 1
    breaks = breaks[~np.isin(breaks, texts.offsets)]
    starts = np.sort(np.concatenate((breaks, texts.offsets[:-1])), kind="stable")
    owner = np.searchsorted(starts, texts.offsets[:-1], "left")
    # Empty texts begin where the next text does; equal starts stay in the order of the texts.
    first = np.arange(len(texts)) + np.searchsorted(breaks, texts.offsets[:-1], "left")
    sequences = np.append(first, len(starts))
    owner = np.repeat(np.arange(len(texts)), np.diff(sequences))
    ends = np.append(starts[1:], len(data))
    size = np.maximum(ends - starts, 1)

    def share(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marked)))
        return (sums[ends] - sums[starts]) / size

    kind = byte_classes(data)
    capital = (data >= 65) & (data <= 90)
    word_starts, word_ends, _ = words(texts)
    codes = hashes(data, word_starts, word_ends, lower=True)
    again = np.zeros(len(data), bool)
    for back in (1, 2, 3):
        again[word_starts[back:][codes[back:] == codes[:-back]]] = True
    begun = np.zeros(len(data), bool)
    begun[word_starts] = True
    per_word = share(begun)
    ending = np.where(ends > starts, data[np.maximum(ends - 1, 0)] if len(data) else 0, 0)
    ending = np.where((ending == 10) & (ends - 2 >= starts), data[np.maximum(ends - 2, 0)] if len(data) else 0, ending)
    code = hashes(data, starts, ends) ^ (owner.astype(np.uint64) << np.uint64(40))
    repeated = np.ones(len(starts), bool)
    repeated[np.unique(code, return_index=True)[1]] = False
    measures = np.stack(
        [
            np.minimum(np.log2(size) * 1.5, STEPS - 1).astype(np.int64),
            _steps(share(kind == LETTER)),
            _steps(share(kind == NUMBER)),
            _steps(share(kind == OTHER)),
            _steps(share(capital)),
            _steps(per_word),
            _steps(share(again) / np.maximum(per_word, 1e-9)),
            _steps(share(np.isin(data, list(b"|#*$%&<>{}\\=_~^!")))),
            np.minimum(np.isin(ending, list(b".!?:;\"'")) + 2 * repeated, STEPS - 1).astype(np.int64),
            np.isin(np.arange(len(starts)), first).astype(np.int64),
        ],
        axis=1,
    )
    own = measures + np.arange(MEASURES) * STEPS
    edge = np.full((1, MEASURES), -1)
    previous = np.concatenate((edge, own[:-1])) + MEASURES * STEPS
    following = np.concatenate((own[1:], edge)) + 2 * MEASURES * STEPS
    outside = 3 * MEASURES * STEPS
    previous[sequences[:-1]] = outside
    following[sequences[1:] - 1] = outside + 1
    features = np.concatenate((own, previous, following), axis=1)
    return Items(features.ravel(), np.arange(len(starts) + 1) * features.shape[1], sequences), owner, size


def train(texts: list[str], good: list[int]) -> ChainModel | None:
    """Learn from whole-document labels, 1 for good; each line counts as its document does."""
    if not texts:
        return None
    parts, truth = [], []
    for part in text_slices(pa.array(texts, pa.string())):
        items, owner, _ = line_items(part)
        parts.append(items)
        truth.append(np.array(good)[part.first + owner])
    return fit(joined(parts), np.concatenate(truth), [0, 1], 3 * MEASURES * STEPS + 2, rounds=40)


def sample(docs: DataFrame, labels: DataFrame) -> ChainModel | None:
    """Train on up to SAMPLE_ROWS labelled documents, chosen by a hash of their doc_id.

    `labels` has doc_id and quality; rows where either is null, or without a text, don't count.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_ROWS)
    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "quality")
        .orderBy(F.xxhash64("doc_id"), "text", "quality")
        .limit(SAMPLE_ROWS)
        .collect()
    )
    return train([r.text for r in rows], [r.quality for r in rows])


def grade(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """Add score (0 to 1, higher is better) to every row.

    A null or empty text counts as one empty line. Without a model every score is 0.5. The
    columns of `docs` stay; a column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != "score"]

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, column = shared.value, batch.column(kept.index("text"))
        for texts in text_slices(column):
            found = np.full(len(texts), 0.5)
            if own is not None:
                items, owner, size = line_items(texts)
                good = own.probabilities(items)[:, 1]
                found = np.bincount(owner, good * size, len(texts)) / np.bincount(owner, size, len(texts))
            rows = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.clip(found, 0.0, 1.0))], [*kept, "score"])

    quoted = ["`" + c.replace("`", "``") + "`" for c in kept]
    schema = ", ".join(f"{q} {docs.schema[c].dataType.simpleString()}" for q, c in zip(quoted, kept, strict=True))
    return map_batches(docs.select(*map(F.col, quoted)), score, f"{schema}, score double")
