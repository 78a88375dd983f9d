"""Polynomial string hash over UTF-16 code units, in wrapping 32-bit arithmetic.

The fingerprint of a table is the JVM ``String.hashCode`` of one long text:
``h = sum(t[i] * 31 ** (n - 1 - i)) mod 2**32`` over the n UTF-16 code units t.
Any piece of text reduces to a summary ``(h, p)`` with ``p = 31 ** n mod 2**32``,
and summaries of consecutive pieces merge associatively (but not commutatively):

    (h1, p1) + (h2, p2) = (h1 * p2 + h2, p1 * p2)        identity (0, 1)

so the text never has to exist in one place.  This module holds the NumPy side:
summaries of many text segments at once, computed from an Arrow string array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MASK = 0xFFFFFFFF
BASE = 31
# 31 is odd, hence invertible modulo 2**32; the inverse undoes a power of 31.
BASE_INVERSE = pow(BASE, -1, 1 << 32)

_powers = np.ones(1, dtype=np.uint32)
_inverse_powers = np.ones(1, dtype=np.uint32)


def _grow(table: np.ndarray, factor: int, size: int) -> np.ndarray:
    if len(table) > size:
        return table
    n = max(size + 1, 2 * len(table))
    steps = np.full(n, factor, dtype=np.uint32)
    steps[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(steps, dtype=np.uint32)


def powers(size: int) -> np.ndarray:
    """31**k mod 2**32 for k = 0..size (at least)."""
    global _powers
    _powers = _grow(_powers, BASE, size)
    return _powers


def inverse_powers(size: int) -> np.ndarray:
    """31**-k mod 2**32 for k = 0..size (at least)."""
    global _inverse_powers
    _inverse_powers = _grow(_inverse_powers, BASE_INVERSE, size)
    return _inverse_powers


def text_summary(text: str) -> tuple[int, int]:
    """(h, p) of one Python string, code unit by code unit."""
    units = np.frombuffer(text.encode("utf-16-le"), dtype="<u2")
    h = 0
    for unit in units.tolist():
        h = (h * BASE + unit) & MASK
    return h, pow(BASE, len(units), 1 << 32)


def merge(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
    return ((left[0] * right[1] + right[0]) & MASK, (left[1] * right[1]) & MASK)


def to_signed(h: int) -> int:
    h &= MASK
    return h - (1 << 32) if h >= (1 << 31) else h


def _utf8_unit_counts(data: np.ndarray) -> np.ndarray:
    """UTF-16 code units contributed by each UTF-8 byte.

    A byte starting a character counts one unit, and a four-byte lead byte
    (a character above U+FFFF, a surrogate pair in UTF-16) counts one more.
    """
    lead = (data & 0xC0) != 0x80
    four = (data & 0xF8) == 0xF0
    return lead.astype(np.int64) + four.astype(np.int64)


def segment_summaries(texts: pa.Array, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summaries of consecutive row segments of a string array.

    ``starts`` holds the first row of each segment, ascending, beginning with 0.
    Segment j covers rows ``starts[j]`` up to the next start; its text is the
    concatenation of those rows.  Null rows count as empty text.  Returns
    ``(h, p)`` as uint32 arrays, one entry per segment.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_large_string(texts.type):
        offset_type = np.int64
    else:
        texts = texts.cast(pa.string())
        offset_type = np.int32
    n_rows = len(texts)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=offset_type)[texts.offset : texts.offset + n_rows + 1]
    offsets = offsets.astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data_buffer, dtype=np.uint8)[first:last] if data_buffer is not None else np.zeros(0, np.uint8)
    offsets = offsets - first

    # Code-unit position of every row boundary.
    unit_cum = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_utf8_unit_counts(data), out=unit_cum[1:])
    row_units = unit_cum[offsets]
    n_units = int(row_units[-1])

    units = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-16-le"), dtype="<u2")
    if len(units) != n_units:
        raise ValueError("text is not valid UTF-8")

    # S[a:b] = sum c_i * 31**(N-1-i); the segment hash is S[a:b] * 31**-(N-b).
    pw = powers(n_units)
    with np.errstate(over="ignore"):
        weighted = units.astype(np.uint32) * pw[n_units - 1 - np.arange(n_units)] if n_units else np.zeros(0, np.uint32)
        cum = np.zeros(n_units + 1, dtype=np.uint32)
        np.cumsum(weighted, dtype=np.uint32, out=cum[1:])
        seg_start_units = row_units[starts]
        ends = np.append(starts[1:], n_rows)
        seg_end_units = row_units[ends]
        sums = cum[seg_end_units] - cum[seg_start_units]
        h = sums * inverse_powers(n_units)[n_units - seg_end_units]
        p = pw[seg_end_units - seg_start_units]
    return h.astype(np.uint32), p.astype(np.uint32)
