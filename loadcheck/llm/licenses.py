"""Licence notices in texts, also misspelt ones, with the places where they stand.

A short notice with a few wrong characters is found in two steps. The notice is split into one
piece more than it may have errors, so at least one piece stands in the text unchanged. Places of
such pieces are candidates; the regex library then matches the whole notice there, with a bounded
number of inserted, missing and changed characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are stretches of ASCII letters and digits and of all characters beyond ASCII.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

HITS = "array<struct<label: string, notice: string, word: long, start: long, end: long, errors: int>>"


@dataclass(frozen=True)
class Notice:
    """Words of a notice, in lower case, and how many characters of it may be wrong.

    `exact` lists the words that must be right, because they tell licences apart.
    """

    label: str
    words: str
    errors: int = 0
    exact: tuple[str, ...] = ()

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """The pieces of the notice, each with its place in it."""
        text, parts = self.words.encode(), self.errors + 1
        cuts = [k * len(text) // parts for k in range(parts + 1)]
        return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.words.encode()), self.errors))

    def places(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of each place in a text of words with a blank around each."""
        if not self.errors:
            phrase = b" %s " % self.words.encode()
            at = text.find(phrase)
            while at >= 0:
                yield at + 1, at + len(phrase) - 1, 0
                at = text.find(phrase, at + 1)
            return
        candidates = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                candidates.add(at - offset)
                at = text.find(piece, at + 1)
        length, past = len(self.words.encode()), 0
        for at in sorted(candidates):
            # One blank on either side belongs to the window, for the ends of words.
            begin, end = max(at - self.errors - 1, past, 0), at + length + self.errors + 1
            found = self.pattern.search(text, begin, end) if begin < end else None
            if found and set(self.exact) <= set(found[0].decode(errors="replace").split()):
                yield found.start(), found.end(), sum(found.fuzzy_counts)
                past = found.end()


#: Short notices by which common licences are declared.
NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 6),
    Notice("apache-2", "apache license version 2", 2, ("apache", "2")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 5),
    Notice("gpl-2", "gnu general public license version 2", 3, ("gnu", "2")),
    Notice("gpl-3", "gnu general public license version 3", 3, ("gnu", "3")),
    Notice("lgpl", "gnu lesser general public license", 3, ("gnu", "lesser")),
    Notice("agpl", "gnu affero general public license", 3, ("gnu", "affero")),
    Notice("mpl-2", "mozilla public license version 2", 3, ("mozilla", "2")),
    Notice("cc-by", "creative commons attribution license", 3, ("attribution",)),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3, ("attribution",)),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3, ("attribution",)),
    Notice("cc-by-nc", "licensed under cc by nc", 2, ("cc", "by", "nc")),
    Notice("cc-by-sa", "licensed under cc by sa", 2, ("cc", "by", "sa")),
)


def find_notices(text: str | None, notices: Sequence[Notice]) -> tuple[int, list[tuple]]:
    """The number of words, and (label, notice, word, start, end, errors) of each notice found."""
    data = (text or "").encode(errors="replace")
    plain = data.translate(_WORD_BYTES)
    words = plain.split()
    joined = b" %s " % b" ".join(words)
    found = [(notice, *place) for notice in notices for place in notice.places(joined)]
    if not found:
        return len(words), []
    # Which words a place covers, and where these stand in the text, in characters.
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    inside = np.frombuffer(b" %s " % plain, np.uint8) != 32
    starts, ends = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
    hits = []
    for notice, start, end, errors in found:
        first, last = np.searchsorted(blanks, (start, end), "right") - 1
        last = max(first, last - 1)
        span = int(characters[starts[first]]), int(characters[ends[last]])
        hits.append((notice.label, notice.words, int(first), *span, errors))
    return len(words), sorted(hits, key=lambda hit: (hit[2], hit[1], hit[3:]))


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licence notices in each document: all columns of `docs`, n_words and `notices`.

    Each notice found has its label, the notice that it was compared with, the number of its first
    word (from 0), its place in the text in characters (start, and end after the last) and its
    number of wrong characters. A notice allowed no errors is found at every place; places of one
    that is allowed some don't overlap. Null and empty texts have no words. `docs` needs a text;
    columns of its own named n_words or notices are replaced. Every row is scanned by itself, so
    repeated rows give repeated results.
    """
    kept = docs.drop("n_words", "notices")
    hits = T.ArrayType(T.StructType.fromDDL(HITS[len("array<struct<") : -2]))
    schema = T.StructType([*kept.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("notices", hits)])
    names = hits.elementType.names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.string() if n in ("label", "notice") else pa.int32() if n == "errors" else pa.int64()) for n in names]))
        for batch in batches:
            found = [find_notices(text.as_py(), notices) for text in batch.column("text")]
            places = [[dict(zip(names, hit, strict=True)) for hit in hits] for _, hits in found]
            batch = batch.append_column("n_words", pa.array([n for n, _ in found], pa.int64()))
            yield batch.append_column("notices", pa.array(places, kind))

    return kept.mapInArrow(scan, schema)


def labels_of(notices: str) -> F.Column:
    """The distinct labels of some notices, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
