"""Word splitting and counting over text columns.

A word is a maximal run of non-whitespace characters, whitespace being the
Unicode White_Space set (no-break space included).  Case and punctuation
are kept, so "Data", "data" and "data," are three words.  Lengths are in
code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"(?U)\s+"


def words(c) -> Column:
    """Array of the words of a text, in order (empty for blank text)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(c, WHITESPACE, -1), lambda w: F.length(w) > 0)


def word_count(c) -> Column:
    """Number of words of a text; 0 for empty or blank text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_count(c, F.lit(r"(?U)\S+"))


def word_count_compat(c) -> Column:
    """The word count of a plain single-space split: one more than
    ``word_count`` when the text is empty, or starts with whitespace and
    holds a word."""
    c = F.col(c) if isinstance(c, str) else c
    extra = (c == "") | c.rlike(r"(?U)^\s+\S")
    return word_count(c) + F.when(extra, 1).otherwise(0)
