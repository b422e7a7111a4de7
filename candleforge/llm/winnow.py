"""Document fingerprints by winnowing.

Hashes of all runs of ``k`` words are slid under a window; each window keeps its smallest hash, the rightmost of equal
ones. Two texts that share ``window + k - 1`` words in a row therefore always share a fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleforge.llm.columns import first, gram_hashes, let, shifted, words

GRAM_WORDS = 3
WINDOW = 8


def fingerprint(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """array<bigint> of the text's chosen k-grams: the upper 32 bits hold the hash, the lower the place from the end.

    A text of fewer than ``k`` words counts as one k-gram, one with fewer than ``window`` k-grams as one window. Null
    texts and texts without words have no fingerprint (an empty array).
    """

    def keyed(hashes: Column) -> Column:
        grams = first(gram_hashes(hashes, k), F.size(hashes) - (k - 1))
        whole = F.array(F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: F.xxhash64(a, b)))
        grams = F.when(F.size(hashes) >= k, grams).when(F.size(hashes) > 0, whole).otherwise(F.array().cast("array<bigint>"))
        return F.transform(grams, lambda h, i: F.shiftleft(F.shiftright(h, 32), 32).bitwiseOR(F.lit(2**31 - 1).cast("long") - i))

    def least(keys: Column) -> Column:
        low, span = keys, 1
        while span < window:
            step = min(span, window - span)
            low = _lower(low, step)
            span += step
        return F.array_distinct(first(low, F.greatest(F.size(keys) - (window - 1), F.lit(1))))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return let(let(hashes, keyed), least)


def _lower(array: Column, by: int) -> Column:
    return let(array, lambda a: F.zip_with(a, shifted(a, by), lambda x, y: F.least(x, y)))


def hashes(prints: Column) -> Column:
    """The 32-bit hashes of a fingerprint, without places and repetitions."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, 32).cast("int")))


def places(prints: Column) -> Column:
    """Where the chosen k-grams begin, as word numbers from 0."""
    return F.transform(prints, lambda p: F.lit(2**31 - 1).cast("long") - p.bitwiseAND(F.lit(2**32 - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Twice the common hashes over all hashes of two fingerprints: 0 to 1; two empty ones are alike."""
    both = F.struct(hashes(a).alias("a"), hashes(b).alias("b"))
    total = lambda s: F.size(s["a"]) + F.size(s["b"])
    return let(both, lambda s: F.when(total(s) == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(s["a"], s["b"])) / total(s)))


def as_text(prints: Column) -> Column:
    """A fingerprint as one string: eight hex digits for each chosen hash, in text order."""
    return F.array_join(F.transform(prints, lambda p: F.lpad(F.hex(F.shiftrightunsigned(p, 32)), 8, "0")), "")
