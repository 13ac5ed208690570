"""Column expressions for text: trimming, inline markup, tokens and keys.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inline markup elements that can appear inside titles, abstract sections and
# affiliations (italic, bold, underline, superscript, subscript, emphasis).
INLINE_TAGS = ("i", "b", "u", "sup", "sub", "em", "strong")

INLINE_TAG_PATTERN = r"</?(?:" + "|".join(INLINE_TAGS) + r")(?:\s[^<>]*)?/?>"

# White space in the Unicode sense (spaces, tabs, newlines, no-break spaces).
_WS_EDGES = r"(?U)^\s+|\s+$"
_WS_RUNS = r"(?U)\s+"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A word is a maximal run of characters that are not white space.
WORD_PATTERN = r"(?U)\S+"


def strip_ws(col: Column) -> Column:
    """Trim white space, including newlines and tabs, at both ends."""
    return F.regexp_replace(col, _WS_EDGES, "")


def collapse_ws(col: Column) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return strip_ws(F.regexp_replace(col, _WS_RUNS, " "))


def remove_inline_tags(col: Column) -> Column:
    """Remove inline markup tags, keeping the text inside them."""
    return F.regexp_replace(col, INLINE_TAG_PATTERN, "")


def tokens(col: Column) -> Column:
    """Lower-cased tokens of a text, in order (an empty array for null)."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(F.coalesce(col, F.lit("")), F.lit(WORD_PATTERN)).cast("int")


def author_key(last_name: Column, initials: Column) -> Column:
    """Name key ``last|initials``, lower-cased; null when the last name is empty."""
    last = F.lower(F.trim(F.coalesce(last_name, F.lit(""))))
    ini = F.lower(F.trim(F.coalesce(initials, F.lit(""))))
    return F.when(last != "", F.concat(last, F.lit("|"), ini))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_end_micros(day: Column) -> Column:
    """Microseconds since the epoch of the first instant after a UTC day."""
    return (F.unix_date(day).cast("long") + 1) * F.lit(86_400_000_000)
