"""Latest-version deduplication: one row per key, the highest version winning.

This replaces a replacing-merge table read with ``FINAL``: versions are
ordered by a list of columns (greatest first, NULLs lowest) and the first
row of each key is kept.  Spark plans ``row_number() = 1`` as a window group
limit, which also trims each key locally before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first by ``order`` descending.

    NULL is a value of its own in the key.  Give ``order`` enough columns to
    make the pick deterministic; rows equal in all of them are identical for
    the caller's purpose.
    """
    w = Window.partitionBy(*keys).orderBy(*[_desc(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
