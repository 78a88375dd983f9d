"""CSV dialect of a load: separator, header, parse mode, multi-line records, reader options.

A load names its dialect in two places: a separate header flag,
and a list of pass-through reader options.  An option ``header`` wins over the flag; with
neither, there is no header.  Option keys match without regard to case, and ``true`` /
``false`` values in any case.  An unknown parse mode reads permissively, as Spark does.
Every other option (``quote``, ``escape``, ``encoding``, ``nullValue``, ``comment``, ...) goes
to Spark's CSV reader as it is, except those that would change the imposed schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

PERMISSIVE = "PERMISSIVE"
DROPMALFORMED = "DROPMALFORMED"
FAILFAST = "FAILFAST"
MODES = (PERMISSIVE, DROPMALFORMED, FAILFAST)
# Options that the imposed schema and its bookkeeping decide.
_OWN = ("inferschema", "enforceschema", "columnnameofcorruptrecord", "columnpruning")
# Options about files; lines that are already text have no use for them.
_FILE_ONLY = ("encoding", "charset", "linesep", "pathglobfilter", "recursivefilelookup", "modifiedbefore", "modifiedafter", "compression")


@dataclass(frozen=True)
class CsvDialect:
    sep: str = ","
    header: bool = False
    mode: str = PERMISSIVE
    multiline: bool = False
    #: Other reader options as (lower-case key, value), sorted by key.
    extra: tuple[tuple[str, str], ...] = ()

    @property
    def quote(self) -> str:
        return dict(self.extra).get("quote", '"')

    @property
    def escape(self) -> str:
        return dict(self.extra).get("escape", "\\")

    @property
    def comment(self) -> str:
        return dict(self.extra).get("comment", "")

    @property
    def encoding(self) -> str:
        options = dict(self.extra)
        return options.get("encoding", options.get("charset", "UTF-8"))

    def line_options(self) -> dict[str, str]:
        """The other options that apply to single lines."""
        return {k: v for k, v in self.extra if k not in _FILE_ONLY}


def _flag(value: str | bool | None) -> bool | None:
    if value is None or isinstance(value, bool):
        return value
    text = str(value).strip().lower()
    if text == "true":
        return True
    if text == "false":
        return False
    return None


def option_pairs(options: Mapping[str, str] | Iterable | None) -> list[tuple[str, str]]:
    """Options as (key, value) pairs, from a mapping, pairs, or Row-like structs."""
    if options is None:
        return []
    if isinstance(options, Mapping):
        return [(str(k), v) for k, v in options.items()]
    pairs = []
    for item in options:
        if isinstance(item, (tuple, list)):
            key, value = item[0], item[1]
        elif isinstance(item, Mapping):
            key, value = item["key"], item["value"]
        else:
            key, value = item["key"], item["value"]
        pairs.append((str(key), value))
    return pairs


def resolve_dialect(with_header: bool | None = None, options=None) -> CsvDialect:
    """The dialect from a header flag (None = unset) and pass-through options."""
    sep, header, mode, multiline = ",", with_header, PERMISSIVE, False
    extra = {}
    for key, value in option_pairs(options):
        k = key.strip().lower()
        if k in ("sep", "delimiter"):
            sep = value if value is not None else ","
        elif k == "header":
            parsed = _flag(value)
            header = parsed if parsed is not None else False
        elif k == "mode":
            upper = (value or "").strip().upper()
            mode = upper if upper in MODES else PERMISSIVE
        elif k == "multiline":
            multiline = bool(_flag(value))
        elif k not in _OWN and value is not None:
            extra[k] = str(value)
    return CsvDialect(sep=sep, header=bool(header), mode=mode, multiline=multiline, extra=tuple(sorted(extra.items())))
