"""Counting and splitting lines of text held in a column.

Two notions of a line end are supported:

- ``LINE_END``: LF, CR or CRLF (CRLF is one end), as text readers use.
- ``WIDE_LINE_END``: those plus VT, FF, U+001C-U+001E, U+0085, U+2028 and
  U+2029, the boundaries of Unicode-aware line splitting.

Blank lines count, an unterminated last line counts, and empty text has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for one line end.
LINE_END = r"\r\n|\r|\n"
WIDE_LINE_END = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ends_with_break(text: Column | str, ends: str = LINE_END) -> Column:
    return _col(text).rlike(f"(?:{ends})\\z")


def count_lines(text: Column | str, ends: str = LINE_END) -> Column:
    """Number of line ends, plus one for a non-empty unterminated last line."""
    t = _col(text)
    breaks = F.regexp_count(t, F.lit(ends))
    tail = F.when((F.length(t) > 0) & ~ends_with_break(t, ends), 1).otherwise(0)
    return (breaks + tail).cast("bigint")


def split_lines(text: Column | str, ends: str = LINE_END) -> Column:
    """Array of the lines without their ends; empty text gives an empty array."""
    t = _col(text)
    parts = F.split(t, ends, -1)
    return (
        F.when(F.length(t) == 0, F.array().cast("array<string>"))
        .when(ends_with_break(t, ends), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
