"""Load ids (snapshot ids) stamped on every row of a load.

A generated id has 17 characters: the load's start time in UTC as ``yyyyMMddHHmmss``,
then a 3-character suffix if one is given, else the three millisecond digits of that
time.  It is computed once, on the driver, when the load starts, and enters the plan
as a literal, so every row of the load carries the same value.
"""

from __future__ import annotations

import datetime as _dt

SNAPSHOT_ID_LENGTH = 17
SUFFIX_LENGTH = 3


def generate_snapshot_id(start: _dt.datetime | None = None, suffix: str | None = None) -> str:
    if start is None:
        start = _dt.datetime.now(_dt.timezone.utc)
    elif start.tzinfo is not None:
        start = start.astimezone(_dt.timezone.utc)
    if suffix is not None and len(suffix) != SUFFIX_LENGTH:
        raise ValueError(f"snapshot id suffix must have {SUFFIX_LENGTH} characters, got {suffix!r}")
    tail = suffix if suffix is not None else f"{start.microsecond // 1000:03d}"
    return start.strftime("%Y%m%d%H%M%S") + tail
