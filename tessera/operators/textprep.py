"""Table-level text preparation: per-column rules evaluated as native expressions.

Positions and lengths count code points.  Offsets are zero-based and a failed search
gives -1.  Every rule is a ``Column -> Column`` function, so a job is one projection over
the table and runs inside whole-stage code generation (except the per-character case
mapping of non-ASCII text, which calls into ``java.lang.Character``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (WHITESPACE_CLASS, WHITESPACE_RUN, capitalize, chars,
                                    is_blank, lower_simple, quote_regex, swap_case,
                                    uncapitalize, upper_simple)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ------------------------------------------------------------------ white space

def chomp(col: str | Column) -> Column:
    """Remove one final CR LF, LF or CR."""
    return F.regexp_replace(_c(col), r"(\r\n|\n|\r)\z", "")


def delete_whitespace(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), WHITESPACE_CLASS, "")


def strip(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}\\z", "")


def tidy(col: str | Column) -> Column:
    """No white space at the ends and one blank for each inner run."""
    return F.trim(F.regexp_replace(_c(col), WHITESPACE_RUN, " "))


def strip_to_null(col: str | Column) -> Column:
    return F.nullif(strip(col), F.lit(""))


def strip_to_empty(col: str | Column) -> Column:
    return F.coalesce(strip(col), F.lit(""))


# ------------------------------------------------------------------ rewriting

def overlay(col: str | Column, text: str, start: int, end: int) -> Column:
    """Replace characters ``[start, end)`` by ``text``; the range is clipped to the value."""
    c = _c(col)
    return F.concat(F.substring(c, 1, start), F.lit(text), F.substring(c, end + 1, 2147483647))


def replace_each(col: str | Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """One left-to-right pass replacing each search string by its replacement; at one
    position the earlier-listed search wins and replaced text is never rescanned."""
    c = _c(col)
    pattern = "|".join(quote_regex(s) for s, _ in pairs) + "|(?s)."
    tokens = F.regexp_extract_all(c, F.lit(pattern), 0)

    def swap(t: Column) -> Column:
        out = None
        for s, r in pairs:
            out = F.when(t == s, F.lit(r)) if out is None else out.when(t == s, F.lit(r))
        return out.otherwise(t)

    return F.when(c.isNotNull(), F.array_join(F.transform(tokens, swap), ""))


# ------------------------------------------------------------------ formatting

def abbreviate(col: str | Column, width: int) -> Column:
    c = _c(col)
    return F.when(F.char_length(c) <= width, c).otherwise(F.concat(F.left(c, F.lit(width - 3)), F.lit("...")))


def append_if_missing(col: str | Column, suffix: str, ignore_case: bool = False) -> Column:
    c = _c(col)
    if ignore_case:
        has = lower_simple(F.right(c, F.lit(len(suffix)))) == F.lit(suffix.lower())
    else:
        has = F.endswith(c, F.lit(suffix))
    return F.when(has, c).otherwise(F.concat(c, F.lit(suffix)))


def center(col: str | Column, size: int, pad: str) -> Column:
    """Pad both sides to ``size``; the left side gets half the padding, rounded down."""
    c = _c(col)
    n = F.char_length(c)
    left = F.floor((F.lit(size) - n) / 2).cast("int")
    return F.when(n >= size, c).otherwise(F.rpad(F.lpad(c, n + left, pad), size, pad))


# ------------------------------------------------------------------ matching

def contains_ci(col: str | Column, s: str) -> Column:
    return F.contains(lower_simple(col), F.lit(s.lower()))


def starts_ci(col: str | Column, s: str) -> Column:
    return F.startswith(lower_simple(col), F.lit(s.lower()))


def ends_ci(col: str | Column, s: str) -> Column:
    return F.endswith(lower_simple(col), F.lit(s.lower()))


def never_null(test: Column) -> Column:
    return F.coalesce(test, F.lit(False))


# ------------------------------------------------------------------ locating

def count_matches(col: str | Column, term: str) -> Column:
    """Non-overlapping occurrences; 0 for null or empty."""
    return F.coalesce(F.regexp_count(_c(col), F.lit(quote_regex(term))), F.lit(0)).cast("int")


def _parts(col: Column, term: str) -> Column:
    return F.split(col, quote_regex(term), -1)


def index_of(col: str | Column, term: str) -> Column:
    return F.coalesce(F.locate(term, _c(col)) - 1, F.lit(-1)).cast("int")


def ordinal_index_of(col: str | Column, term: str, n: int) -> Column:
    """Position of the ``n``-th occurrence (for terms that cannot overlap themselves)."""
    parts = _parts(_c(col), term)
    pos = F.char_length(F.array_join(F.slice(parts, 1, n), term))
    return F.coalesce(F.when(F.size(parts) > n, pos), F.lit(-1)).cast("int")


def last_ordinal_index_of(col: str | Column, term: str, n: int = 1) -> Column:
    """Position of the ``n``-th occurrence counted from the end."""
    parts = _parts(_c(col), term)
    found = F.size(parts) - 1
    k = found - n + 1
    pos = F.char_length(F.array_join(F.slice(parts, 1, F.greatest(k, F.lit(1))), term))
    return F.coalesce(F.when(k >= 1, pos), F.lit(-1)).cast("int")


# ------------------------------------------------------------------ extracting

def substring_before(col: str | Column, sep: str) -> Column:
    return F.substring_index(_c(col), sep, 1)


def substring_after_last(col: str | Column, sep: str) -> Column:
    c = _c(col)
    return F.when(F.contains(c, F.lit(sep)), F.substring_index(c, sep, -1)).otherwise(F.when(c.isNotNull(), F.lit("")))


def substring_before_last(col: str | Column, sep: str) -> Column:
    c = _c(col)
    after = F.substring_index(c, sep, -1)
    cut = F.char_length(c) - F.char_length(after) - len(sep)
    return F.when(F.contains(c, F.lit(sep)), F.substring(c, F.lit(1), cut)).otherwise(c)


def substring_after(col: str | Column, sep: str) -> Column:
    c = _c(col)
    return F.when(F.contains(c, F.lit(sep)),
                  F.substring(c, F.locate(sep, c) + len(sep), F.lit(2147483647))
                  ).otherwise(F.when(c.isNotNull(), F.lit("")))


def substring_between(col: str | Column, open_: str, close: str) -> Column:
    """Text between the first ``open_`` and the next ``close`` after it; null if missing.

    Linear time: the part before the opener and the part up to the closer are taken by
    possessive runs that never backtrack (single-character delimiters).
    """
    c = _c(col)
    if len(open_) != 1 or len(close) != 1:
        raise ValueError("single-character delimiters only")
    o, k = (f"\\x{{{ord(ch):X}}}" for ch in (open_, close))
    pattern = f"^[^{o}]*+{o}([^{k}]*+){k}"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def mid(col: str | Column, pos: int, length: int) -> Column:
    return F.substring(_c(col), pos + 1, length)


# ------------------------------------------------------------------ profiling

UPPER_ONLY = r"^\p{javaUpperCase}+\z"
LOWER_ONLY = r"^\p{javaLowerCase}+\z"
DIGITS_ONLY = r"^\p{Nd}+\z"
DIGITS_OR_SPACE = r"^[\p{Nd} ]*\z"
# decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# then an optional exponent
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def profile(df: DataFrame, group: str, col: str) -> DataFrame:
    """Per group counts of case, blank, empty and numeric values in one aggregation."""
    v = F.col(col)
    empty = v.isNull() | (v == "")
    blank = is_blank(v)
    rows = F.count(F.lit(1))
    return df.groupBy(group).agg(
        rows.alias("rows"),
        F.count_if(F.coalesce(v.rlike(UPPER_ONLY), F.lit(False))).alias("all_upper"),
        F.count_if(F.coalesce(v.rlike(LOWER_ONLY), F.lit(False))).alias("all_lower"),
        F.count_if(blank).alias("blank"),
        (rows - F.count_if(blank)).alias("not_blank"),
        F.count_if(empty).alias("empty"),
        (rows - F.count_if(empty)).alias("not_empty"),
        F.count_if(F.coalesce(v.rlike(DIGITS_ONLY), F.lit(False))).alias("numeric"),
        F.count_if(F.coalesce(v.rlike(DIGITS_OR_SPACE), F.lit(False))).alias("numeric_space"),
    )


def common_prefix(df: DataFrame, group: str, col: str) -> DataFrame:
    """Longest prefix shared by all non-null values of each group.

    The prefix shared by a whole set equals the prefix shared by its smallest and
    largest member, so only ``min`` and ``max`` are aggregated (merged map-side).
    """
    ends = df.where(F.col(col).isNotNull()).groupBy(group).agg(
        F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    lo, hi = chars("_lo"), chars("_hi")
    same = F.zip_with(lo, hi, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_diff = F.array_position(same, False)
    n = F.when(first_diff == 0, F.size(same)).otherwise(first_diff - 1)
    return ends.select(group, F.array_join(F.slice(lo, F.lit(1), n.cast("int")), "").alias("prefix"))


def is_digits(col: str | Column) -> Column:
    return F.coalesce(_c(col).rlike(DIGITS_ONLY), F.lit(False))


def is_number(col: str | Column) -> Column:
    return F.coalesce(_c(col).rlike(DECIMAL_NUMBER), F.lit(False))


# ------------------------------------------------------------------ synthetic codes

def random_code(key: Column, seed: int, length: int, alphabet: str, salt: str = "c") -> Column:
    """A code of ``length`` characters drawn from ``alphabet`` by hashing (seed, key, i).

    Depends only on its inputs, so it is stable across runs and partitionings.  Not for
    secrets.
    """
    n = len(alphabet)
    picks = [F.substring(F.lit(alphabet), (F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key, F.lit(i)), F.lit(n)) + 1).cast("int"), 1)
             for i in range(length)]
    return F.concat(*picks)


# re-exported case rules
__all__ = [
    "chomp", "delete_whitespace", "strip", "strip_to_null", "strip_to_empty", "overlay",
    "replace_each", "abbreviate", "append_if_missing", "center", "contains_ci", "starts_ci",
    "ends_ci", "never_null", "count_matches", "index_of", "ordinal_index_of",
    "last_ordinal_index_of", "substring_before", "substring_after", "substring_before_last",
    "substring_after_last", "substring_between", "mid", "profile", "common_prefix",
    "is_digits", "is_number", "random_code", "capitalize", "uncapitalize", "upper_simple",
    "lower_simple", "swap_case",
]
