"""Text column functions: white space, words, code points and simple case mapping.

All are Column expressions evaluated in the JVM.  Case mapping is Unicode *simple*
mapping: one character to one character, free of locale and context.  Spark's ``upper``
and ``lower`` apply the full mapping (``ß`` becomes ``SS``), so the simple one is built once
as a table of characters and applied with ``translate``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: tab, LF, VT, FF, CR, U+001C-U+001F and the Unicode space separators
# except the no-break ones (U+00A0, U+2007, U+202F).
WHITESPACE_CLASS = r"[[\t\n\x0B\f\r\x1C-\x1F\p{Zs}]&&[^\u00A0\u2007\u202F]]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# one code point, line terminators included
CODE_POINT = "(?s)."


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def words(col: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in order; null for a null value."""
    return F.filter(F.split(_c(col), WHITESPACE_RUN, -1), lambda w: F.length(w) > 0)


def chars(col: str | Column) -> Column:
    """The code points of a string, each as a one-character string."""
    return F.regexp_extract_all(_c(col), F.lit(CODE_POINT), 0)


def is_blank(col: str | Column) -> Column:
    """Null, empty or only white space."""
    c = _c(col)
    return c.isNull() | (F.regexp_replace(c, WHITESPACE_RUN, "") == "")


def _upper(ch: str) -> str:
    # where the full upper case has several letters, the title case may still have one
    return next((m for m in (ch.upper(), ch.title()) if len(m) == 1), ch)


def _lower(ch: str) -> str:
    # the one longer result is that of a capital dotted I: a small i and a combining dot
    return ch.lower()[0]


def _title(ch: str) -> str:
    return ch.title() if len(ch.title()) == 1 else ch


def _swap(ch: str) -> str:
    if ch.islower():
        return _upper(ch)
    return _lower(ch) if ch.isupper() or ch.istitle() else ch


@lru_cache(maxsize=None)
def _changed(mapping: Callable[[str], str]) -> tuple[str, str]:
    """The characters that ``mapping`` changes, and what each becomes."""
    changed = [(ch, mapping(ch)) for ch in map(chr, range(sys.maxunicode + 1)) if mapping(ch) != ch]
    return "".join(ch for ch, _ in changed), "".join(to for _, to in changed)


def upper_simple(col: str | Column) -> Column:
    return F.translate(_c(col), *_changed(_upper))


def lower_simple(col: str | Column) -> Column:
    return F.translate(_c(col), *_changed(_lower))


def first_char(col: str | Column) -> Column:
    return F.regexp_extract(_c(col), "^(?s)(.)", 1)


def rest_chars(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), "^(?s).", "")


def capitalize(col: str | Column) -> Column:
    """First character in title case, the rest unchanged."""
    return F.concat(F.translate(first_char(col), *_changed(_title)), rest_chars(col))


def uncapitalize(col: str | Column) -> Column:
    """First character in lower case, the rest unchanged."""
    return F.concat(lower_simple(first_char(col)), rest_chars(col))


def swap_case(col: str | Column) -> Column:
    """Upper- and title-case characters to lower case, lower-case ones to upper case."""
    return F.translate(_c(col), *_changed(_swap))


def initial_key(col: str | Column) -> Column:
    """First character lower-cased by simple mapping; null for null or empty input."""
    c = _c(col)
    return F.when(F.length(c) > 0, lower_simple(first_char(c)))


def quote_regex(s: str) -> str:
    """A regular expression matching ``s`` literally."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"
