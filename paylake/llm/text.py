"""Column expressions on texts that several operators share.

A word is a run of characters other than the six ASCII white-space characters. A NULL
text is read as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def full_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for a NULL, empty or blank text."""
    return F.array_remove(F.split(full_text(text), SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(full_text(text), UPPER, LOWER)


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value computed once, however often the body refers to it.

    Without it, Spark repeats an expression at each mention inside a higher-order function.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def once(value: Column) -> Column:
    """The value, marked so that a later filter on it is not evaluated by repeating its expression.

    Spark moves filters below the projection that computes their columns, and copies the
    expressions along; it leaves them in place when they depend on the row's place.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)
