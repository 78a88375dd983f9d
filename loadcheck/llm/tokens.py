"""Token ids of whole texts under a byte-level BPE vocabulary file, fast enough for a corpus.

Byte-level BPE first splits a text into short pieces (a word with the blank before it, a
number, a run of symbols or of white space) and then encodes each piece by itself. Most
pieces of a corpus repeat, so this module splits a whole batch with numpy, hashes the
pieces, and lets the tokenizer encode each distinct piece once per worker.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

from loadcheck.llm.spans import Texts, hashes

# The classes of characters that the split pattern of this tokenizer family tells apart.
LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
# Unicode's White_Space characters.
WHITE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Bytes of pieces that a worker keeps at most, and what a piece takes besides its ids.
CACHED_BYTES, PIECE_BYTES = 64 << 20, 200


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[list(WHITE)] = SPACE
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = _classes()
    found = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        length = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        point = (data[lead] & (0x7F >> length)).astype(np.int64)
        for k in (1, 2, 3):
            more = length > k
            point[more] = (point[more] << 6) | (data[lead[more] + k] & 0x3F)
        kind = table[point]
        found[lead] = kind
        for k in (1, 2, 3):
            more = length > k
            found[lead[more] + k] = kind[more]
    return found


def split_pieces(texts: Texts) -> np.ndarray:
    """Where each piece starts, over all texts; a piece never crosses from one text to the next."""
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64)
    kind = byte_classes(data)
    begins = np.zeros(len(data) + 1, bool)
    begins[texts.offsets] = True
    cut = begins.copy()
    cut[1:-1] |= kind[1:] != kind[:-1]
    # The last white-space character before a word leaves its run; a blank joins the word.
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~begins[1:-1]) + 1
    last = after - 1
    while len(back := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[back] -= 1
    cut[last] = True
    cut[after[data[last] == 32]] = False
    # English contractions: an apostrophe that starts a piece takes these letters along.
    quote = np.flatnonzero((data == 39) & cut[:-1] & cut[1:] & ~begins[1:])
    one = quote[np.isin(data[quote + 1], list(b"stmd"))]
    two = quote[(quote + 2 < len(data))]
    two = two[~begins[two + 2]]
    two = two[np.isin(data[two + 1] * np.int64(256) + data[two + 2], [a * 256 + b for a, b in (b"re", b"ve", b"ll")])]
    for which, length in ((one, 1), (two, 2)):
        cut[which + 1] = False
        cut[which + 1 + length] = True
    return np.flatnonzero(cut[:-1])


class PieceEncoder:
    """Token ids of texts, with the distinct pieces seen so far kept in memory."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        # When `known` is half of what may be kept, it takes the place of `older`; pieces still
        # in use move back.
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}
        self.held = 0

    def _look_up(self, keys: list[int]) -> list[bytes | None]:
        if self.held > CACHED_BYTES // 2:
            self.older, self.known, self.held = self.known, {}, 0
        found = [self.known.get(k) for k in keys]
        for i, ids in enumerate(found):
            if ids is None and (ids := self.older.get(keys[i])) is not None:
                found[i] = ids
                self._keep(keys[i], ids)
        return found

    def _keep(self, key: int, ids: bytes) -> None:
        self.known[key] = ids
        self.held += len(ids) + PIECE_BYTES

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        encoding = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        ends = np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(pieces)), "right") * 4
        ids, start = ids.tobytes(), 0
        for key, end in zip(keys, ends.tolist(), strict=True):
            self._keep(key, ids[start:end])
            start = end

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text's ids begin (one more entry than texts)."""
        starts = split_pieces(texts)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], len(texts.data))
        distinct, sample, which = np.unique(hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        found = self._look_up(keys)
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            data, at = texts.data.tobytes(), sample[new]
            self._learn([keys[i] for i in new], [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            for i in new:
                found[i] = self.known[keys[i]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool, at = np.frombuffer(b"".join(found), "<u4"), np.concatenate(([0], np.cumsum(sizes)))
        lengths = sizes[which]
        out = np.concatenate(([0], np.cumsum(lengths)))
        ids = pool[np.repeat(at[which] - out[:-1], lengths) + np.arange(out[-1])]
        return ids, out[np.searchsorted(starts, texts.offsets)]


@cache
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary file."""
    return PieceEncoder(path)
