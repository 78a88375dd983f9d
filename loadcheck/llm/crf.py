"""Linear-chain conditional random fields over many sequences at once.

An item (a word, a line) has a few feature numbers; its score for each label is the sum of
their weight rows. A matrix scores each pair of neighbouring labels. Forward-backward gives
every item's label probabilities in view of its whole sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Items:
    """Feature numbers of all items (item i has features[bounds[i]:bounds[i+1]], at least one)
    and where each sequence begins among the items (one more entry than sequences)."""

    features: np.ndarray
    bounds: np.ndarray
    sequences: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def joined(parts: list[Items]) -> Items:
    """The sequences of several sets of items in one."""
    features, bounds, sequences = [], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for part in parts:
        features.append(part.features)
        sequences.append(part.sequences[1:] + len(np.concatenate(bounds)) - 1)
        bounds.append(part.bounds[1:] + bounds[-1][-1])
    return Items(np.concatenate(features), np.concatenate(bounds), np.concatenate(sequences))


def forward_backward(scores: np.ndarray, sequences: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each item, and the expected number of each pair of neighbours.

    All sequences advance together, longest first, so a step costs one small matrix product
    for those that are still running.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    jump = np.exp(pairs - pairs.max()).astype(np.float64)
    lengths = np.diff(sequences)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = sequences[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), "left")
    ahead, behind = local, np.ones_like(local)
    ahead = local / local.sum(axis=1, keepdims=True)
    for t in range(1, steps):
        at = begins[: running[t]] + t
        now = (ahead[at - 1] @ jump) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        at = begins[: running[t]] + t
        now = (local[at] * behind[at]) @ jump.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    found = ahead * behind
    found /= found.sum(axis=1, keepdims=True)
    inner = np.ones(len(local), bool)
    inner[sequences[:-1][np.diff(sequences) > 0]] = False
    at = np.flatnonzero(inner)
    if not len(at):
        return found, np.zeros_like(jump)
    right = local[at] * behind[at]
    total = np.einsum("ni,ij,nj->n", ahead[at - 1], jump, right, optimize=True)
    return found, jump * ((ahead[at - 1] / total[:, None]).T @ right)


@dataclass
class ChainModel:
    """Learned weights: one row of label scores per feature number, and the pair scores."""

    labels: list
    weights: np.ndarray
    pairs: np.ndarray

    def scores(self, items: Items) -> np.ndarray:
        if not len(items):
            return np.zeros((0, len(self.labels)), np.float32)
        return np.add.reduceat(self.weights[items.features], items.bounds[:-1], axis=0)

    def probabilities(self, items: Items, window: int = 0, margin: int = 16) -> np.ndarray:
        """Each item's label probabilities. With a `window`, long sequences are labelled in
        windows of so many items, which see `margin` items more on either side."""
        scores = self.scores(items)
        if not window or not len(items):
            return forward_backward(scores, items.sequences, self.pairs)[0]
        lengths = np.diff(items.sequences)
        count = -(-lengths // window)
        start = np.repeat(items.sequences[:-1], count) + (ranges(np.zeros_like(count), count)) * window
        first, last = np.repeat(items.sequences[:-1], count), np.repeat(items.sequences[1:], count)
        begins, ends = np.maximum(start - margin, first), np.minimum(start + window + margin, last)
        at, which = ranges(begins, ends - begins), np.repeat(np.arange(len(start)), ends - begins)
        found = forward_backward(scores[at], np.concatenate(([0], np.cumsum(ends - begins))), self.pairs)[0]
        return found[(at >= start[which]) & (at < start[which] + window)]


def fit(items: Items, truth: np.ndarray, labels: list, n_features: int, rounds: int = 8, parts: int = 16, rate: float = 0.3, seed: int = 1) -> ChainModel:
    """Maximize the likelihood of the true labels (numbers into `labels`) by adaptive gradient
    steps, each over one of `parts` shares of the sequences. The same input gives the same model."""
    model = ChainModel(labels, np.zeros((n_features, len(labels)), np.float32), np.zeros((len(labels), len(labels))))
    seen, seen_pairs = np.full(n_features, 1e-2, np.float32), np.full_like(model.pairs, 1e-2)
    shuffled = np.random.default_rng(seed).permutation(len(items.sequences) - 1)
    shares = [take(items, share) for share in np.array_split(shuffled, parts) if len(share)]
    for _ in range(rounds):
        for share, at in shares:
            found, expected = forward_backward(model.scores(share), share.sequences, model.pairs)
            goal = truth[at]
            slope = -found
            slope[np.arange(len(goal)), goal] += 1
            own = np.repeat(np.arange(len(share)), np.diff(share.bounds))
            step = np.stack([np.bincount(share.features, slope[own, k], n_features) for k in range(len(labels))], axis=1) / len(goal)
            seen += (step**2).sum(axis=1)
            model.weights += (rate * step / np.sqrt(seen)[:, None]).astype(np.float32)
            inner = np.ones(len(goal), bool)
            inner[share.sequences[:-1]] = False
            after = np.flatnonzero(inner)
            real = np.zeros_like(expected)
            np.add.at(real, (goal[after - 1], goal[after]), 1)
            step = (real - expected) / len(goal)
            seen_pairs += step**2
            model.pairs += rate * step / np.sqrt(seen_pairs)
    return model


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start+1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def take(items: Items, which: np.ndarray) -> tuple[Items, np.ndarray]:
    """Some non-empty sequences as items of their own, and the numbers of their items."""
    lengths = np.diff(items.sequences)[which]
    which, lengths = which[lengths > 0], lengths[lengths > 0]
    at = ranges(items.sequences[:-1][which], lengths)
    sizes = np.diff(items.bounds)[at]
    features = items.features[ranges(items.bounds[:-1][at], sizes)]
    return Items(features, np.concatenate(([0], np.cumsum(sizes))), np.concatenate(([0], np.cumsum(lengths)))), at
