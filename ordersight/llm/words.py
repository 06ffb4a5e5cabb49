"""Column expressions for words, shared by the text operators.

A word is a run of characters other than the space and the control characters from tab to
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def strip(text: Column) -> Column:
    """The text without white space at either end."""
    return F.btrim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The text's words in order; an empty array for a null or blank text."""
    spaced = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:  # splitting at one plain character needs no regular expression
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words(text)).cast("long")
