"""Language identification of whole texts, also where speakers switch languages.

A linear-chain conditional random field labels every word with a language. Its features are
the word itself (a lexicon of hashed words), its first letters, and all runs of up to three
bytes with the word's end marked, so endings count too. Learned scores for neighbouring
labels keep short switches apart from chance resemblances. A text's language is the one with
the largest share of its letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcheck.llm.crf import ChainModel, Items, fit, joined
from loadcheck.llm.spans import LOWER, Texts, hashes, map_batches, text_slices, words
from loadcheck.llm.tokens import LETTER, byte_classes

UNKNOWN = "und"
#: Distinct texts that training reads at most.
SAMPLE_ROWS = 1000
#: Words of a text that are labelled together, in view of some more on either side.
WINDOW_WORDS = 256
FEATURES = 1 << 17
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_items(texts: Texts) -> tuple[Items, np.ndarray, np.ndarray]:
    """Features of all words, each text being a sequence; the text of each word; each word's length."""
    starts, ends, first = words(texts)
    data = np.concatenate((LOWER[texts.data], np.zeros(2, np.uint8))).astype(np.uint32)
    lengths = ends - starts
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    if not len(starts):
        return Items(np.zeros(0, np.int64), np.zeros(1, np.int64), first.astype(np.int64)), owner, lengths
    inside = np.zeros(len(data), bool)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends, 1)
    inside = np.cumsum(edges[:-1]).astype(bool)
    last = np.zeros(len(data), bool)
    last[ends - 1] = True
    second = np.where(last[:-1], 0, data[1:])
    third = np.where(last[:-2] | last[1:-1], 0, data[2:])
    grams = (data[:-2] | (second[:-1] << 8) | (third << 16)) * np.uint32(2654435761)
    at = np.flatnonzero(inside[:-2])
    begins = (grams[starts] ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)
    lexicon = hashes(texts.data, starts, ends, lower=True)
    # Each word's features: its first letters, the word itself, then one per byte.
    bounds = np.concatenate(([0], np.cumsum(lengths + 2)))
    features = np.empty(bounds[-1], np.int64)
    mine = np.ones(len(features), bool)
    mine[bounds[:-1]] = mine[bounds[:-1] + 1] = False
    features[bounds[:-1]] = begins >> np.uint32(15)
    features[bounds[:-1] + 1] = lexicon >> np.uint64(47)
    features[mine] = grams[at] >> np.uint32(15)
    return Items(features, bounds, first.astype(np.int64)), owner, lengths


def train(texts: list[str], languages: list[str], seed: int = 3) -> ChainModel | None:
    """Learn from whole-text labels; without any text there is no model.

    The texts are cut into short stretches that are strung together at random, so that the
    chains switch languages and the model learns how seldom neighbours differ.
    """
    labels = sorted(set(languages))
    if not labels:
        return None
    rng, stretches = np.random.default_rng(seed), []
    for text, language in zip(texts, languages, strict=True):
        own, at = WORD.findall(text), 0
        while at < len(own):
            n = int(rng.integers(4, 40))
            stretches.append((" ".join(own[at : at + n]), labels.index(language)))
            at += n
    stretches = [stretches[i] for i in rng.permutation(len(stretches))]
    chains = [stretches[i : i + 5] for i in range(0, len(stretches), 5)]
    column = pa.array([" ".join(x for x, _ in chain) for chain in chains], pa.string())
    if not chains:
        return None
    items = joined([word_items(part)[0] for part in text_slices(column)])
    truth = np.array([k for chain in chains for x, k in chain for _ in WORD.findall(x)])
    return fit(items, truth, labels, FEATURES)


def sample(docs: DataFrame) -> ChainModel | None:
    """Train on up to SAMPLE_ROWS distinct whole texts with a lang, chosen by a hash of the text."""
    known = docs.where("text is not null and lang is not null").select(F.xxhash64("text").alias("code"), "text", "lang")
    chosen = known.select("code", "lang").distinct().orderBy("code", "lang").limit(SAMPLE_ROWS)
    rows = (
        known.join(F.broadcast(chosen), ["code", "lang"])
        .dropDuplicates(["code", "lang"])
        .orderBy("code", "lang")
        .collect()
    )
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """Add lang_pred and score (its share of the text's letters, 0 to 1) to every row.

    A null text, one without a letter, or any text without a model gives `und` and 0. The
    columns of `docs` stay; columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]

    def label(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, column = shared.value, batch.column(kept.index("text"))
        for texts in text_slices(column):
            best, share = np.full(len(texts), -1), np.zeros(len(texts))
            if own is not None:
                items, owner, _ = word_items(texts)
                letters = np.concatenate(([0], np.cumsum(byte_classes(texts.data) == LETTER)))
                starts, ends, _ = words(texts)
                weight = (letters[ends] - letters[starts]).astype(np.float64)
                found = own.probabilities(items, WINDOW_WORDS) * weight[:, None]
                total = np.stack([np.bincount(owner, found[:, k], len(texts)) for k in range(len(own.labels))], axis=1)
                sums = total.sum(axis=1)
                known = sums > 0
                best[known] = total[known].argmax(axis=1)
                share[known] = total[known].max(axis=1) / sums[known]
            names = [UNKNOWN if k < 0 else own.labels[k] for k in best]
            rows = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(np.minimum(share, 1.0))], [*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{c.replace('`', '``')}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return map_batches(docs.select(*[F.col(f"`{c.replace('`', '``')}`") for c in kept]), label, f"{schema}, lang_pred string, score double")
