"""Text cleaning of job fields and normalisation of CV text.

Everything except HTML entity decoding runs as native Spark expressions.
Decoding follows the HTML5 rules (legacy names without ';', the numeric
replacement table for 128-159), which Spark has no function for, so it runs
as a vectorised pandas UDF that only receives values containing '&'.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode whitespace as Python's str.split and \s see it: the C0 separators,
# space, NEL, no-break space and the Unicode space separators and line/paragraph
# separators.  Zero-width characters are not whitespace.
WS = (r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
      r"\x{202F}\x{205F}\x{3000}]")

TAG = r"<[^>]+>"


def strip_tags(c: Column) -> Column:
    """Replace every '<', one or more non-'>' characters, '>' with one space."""
    return F.regexp_replace(c, TAG, " ")


@F.pandas_udf(T.StringType())
def _unescape_html(values: pd.Series) -> pd.Series:
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) else None)


def decode_entities(c: Column) -> Column:
    """Decode HTML character references once, as HTML5 does; null stays null."""
    has_amp = c.contains("&")
    return F.when(has_amp, _unescape_html(F.when(has_amp, c))).otherwise(c)


def unescape_slashes(c: Column) -> Column:
    """Turn '\\/' into '/', then each pair of backslashes into one."""
    step = F.replace(c, F.lit("\\/"), F.lit("/"))
    return F.replace(step, F.lit("\\\\"), F.lit("\\"))


def collapse_whitespace(c: Column) -> Column:
    """Replace each whitespace run with one space and trim both ends."""
    return F.trim(F.regexp_replace(c, WS + "+", " "))


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace only."""
    return F.regexp_replace(c, "^" + WS + "+|" + WS + "+$", "")


def clean_text(c: Column) -> Column:
    """One-line plain text: tags, then entities, then slashes, then whitespace.

    Not idempotent: '&lt;b&gt;' decodes to a tag that a second pass strips.
    """
    return collapse_whitespace(unescape_slashes(decode_entities(strip_tags(c))))


def normalize_cv_text(c: Column) -> Column:
    """CV text on one line: NUL deleted, bullets and hyphens to spaces, whitespace collapsed.

    Null becomes ''.  En dashes and markup stay.
    """
    return collapse_whitespace(F.translate(F.coalesce(c, F.lit("")), "•-\u0000", "  "))


def split_list(c: Column, sep: str = ",") -> Column:
    """Split a comma list, trim each part of whitespace and drop empty parts."""
    parts = F.split(F.coalesce(c, F.lit("")), sep)
    return F.filter(F.transform(parts, trim_whitespace), lambda p: p != "")


def merge_locations(preference: Column, location: Column) -> Column:
    """Preferred then actual places as one comma list; repeats dropped, first kept.

    Comparison is case-sensitive; the result is '' when no part remains.
    """
    parts = split_list(F.concat_ws(",", preference, location))
    return F.array_join(F.array_distinct(parts), ", ")


def first_number(c: Column) -> Column:
    """The first decimal number in the trimmed text, as a double; null when none."""
    found = F.regexp_extract(trim_whitespace(c), r"(\d+(?:\.\d+)?)", 1)
    return F.when(found != "", found.cast("double"))
