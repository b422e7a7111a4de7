"""Column helpers for texts and arrays; everything runs inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: These part words, as does the space.
BLANKS = "\t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    return F.array_remove(F.split(spaced, " "), "")


def shifted(array: Column, by: int) -> Column:
    """The array from element ``by`` on, so that ``zip_with`` meets each element with a later one."""
    return F.slice(array, F.lit(by + 1), F.greatest(F.size(array) - by, F.lit(0)))


def first(array: Column, n: Column) -> Column:
    return F.slice(array, F.lit(1), F.greatest(n, F.lit(0)))


def gram_hashes(hashes: Column, size: int) -> Column:
    """A hash of each run of ``size`` elements of an array of hashes, made from halves; none if the array is shorter."""
    if size == 1:
        return hashes
    half = size // 2

    def joined(part: Column) -> Column:
        return F.zip_with(part, shifted(part, half), lambda a, b: F.xxhash64(a, b))

    grams = let(gram_hashes(hashes, half), joined)
    if size % 2:
        grams = let(F.struct(hashes.alias("one"), grams.alias("rest")), lambda s: F.zip_with(s["one"], shifted(s["rest"], 1), lambda a, b: F.xxhash64(a, b)))
    return grams
