"""Row selection that keeps an expensive projection computed once per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: Sequence[str | Column]) -> DataFrame:
    """Rows of ``df`` satisfying ``condition``, projected to ``columns``.

    A ``filter`` on a derived column is pushed below the projection with the
    column's whole expression inlined, and filter predicates get no common
    subexpression elimination; for JSON decoding that re-parses the payload
    once per field test.  Emitting a zero-or-one element array and exploding
    it keeps the decoding in one projection, evaluated once per row.
    """
    picked = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.explode(picked).alias("_row")).select("_row.*")
