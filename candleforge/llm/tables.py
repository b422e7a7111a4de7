"""Working tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.session import new_work_dir

#: A table of at most this many narrow rows (ids and numbers) is small enough to broadcast.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps don't depend on lost executors."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark a narrow table for broadcast if its counted ``rows`` allow it; else Spark joins by shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; the texts stay where they are if ``ids`` is small."""
    ids = stored(ids.select("doc_id").distinct(), "left-out")
    return docs.join(small_side(ids, ids.count()), "doc_id", "left_anti").select(*docs.columns)
