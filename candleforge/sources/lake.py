"""Parquet lake and table writers.

* ``lake_write``: candle rows partitioned by exchange / symbol / interval /
  date (``/`` in a symbol becomes ``-``); a rerun replaces only the day
  partitions it touches (dynamic partition overwrite).
* ``append_table``: plain appends (bronze keeps every repeat).
* ``merge_partitions``: idempotent upsert of a partitioned table: the touched
  partitions are read, merged with the updates by latest version, staged,
  and then swapped in with a dynamic partition overwrite.  Untouched
  partitions are never rewritten.  The swap is per partition, not atomic
  across partitions, and assumes a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from candleforge.operators.bronze import lake_symbol
from candleforge.operators.dedup import latest_version

LAKE_PARTITIONS = ["part_exchange", "part_symbol", "part_interval", "part_date"]


def _child(path: str, name: str) -> str:
    return path.rstrip("/") + "/" + name


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], compression: str = "snappy") -> None:
    """Replace the partitions present in ``df`` and leave every other partition as it was."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def with_lake_partitions(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "part_exchange": F.col("exchange"),
            "part_symbol": lake_symbol(F.col("symbol")),
            "part_interval": F.col("interval"),
            "part_date": F.col("_partition_date"),
        }
    )


def lake_write(rows: DataFrame, path: str) -> None:
    """Write bronze-shaped candle rows to the lake, replacing only the touched days."""
    part = with_lake_partitions(rows)
    overwrite_partitions(part.repartition(*LAKE_PARTITIONS), path, LAKE_PARTITIONS)


def run_name(batch: DataFrame) -> str:
    """The id that a stream keeps in its checkpoint: batch numbers repeat under a new checkpoint, this doesn't."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def lake_merge(rows: DataFrame, path: str, staging_root: str) -> None:
    """Add candle rows to the lake: the touched days keep their other candles, and a candle loaded again is replaced."""
    part = with_lake_partitions(rows).drop("_origin")
    stored = read_or_empty(rows.sparkSession, path, part.schema)
    if not stored.inputFiles():  # a new lake has nothing to keep
        return overwrite_partitions(part.repartition(*LAKE_PARTITIONS), path, LAKE_PARTITIONS)
    days = part.select(*LAKE_PARTITIONS).distinct()
    key = ["request_symbol", "open_time"]
    same = lambda cols: [F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols]
    kept = stored.alias("s").join(days.alias("n"), same(LAKE_PARTITIONS), "left_semi")
    kept = kept.alias("s").join(part.select(*LAKE_PARTITIONS, *key).alias("n"), same([*LAKE_PARTITIONS, *key]), "left_anti")
    replace_staged(kept.unionByName(part).repartition(*LAKE_PARTITIONS), path, LAKE_PARTITIONS, staging_root)


def read_lake(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lake folder with its declared schema; partition values stay text / dates as declared."""
    return spark.read.schema(schema).parquet(path)


def lake_schema(row_schema: T.StructType) -> T.StructType:
    fields = list(row_schema.fields) + [
        T.StructField("part_exchange", T.StringType()),
        T.StructField("part_symbol", T.StringType()),
        T.StructField("part_interval", T.StringType()),
        T.StructField("part_date", T.DateType()),
    ]
    return T.StructType(fields)


def append_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def _partition_filter(partition_col: str, values: list) -> Column:
    if not values:
        return F.lit(False)
    return F.col(partition_col).isin(values)


def merge_partitions(
    spark: SparkSession,
    target_path: str,
    schema: T.StructType,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_col: str,
    staging_root: str,
) -> None:
    """Upsert ``updates`` into the table at ``target_path`` (partitioned by ``partition_col``).

    Per key the first row by ``order`` (descending) wins, whether it is stored
    or new, so the order of merges doesn't matter.  The merged partitions are first written to a fresh folder under
    ``staging_root`` and only then replace the target's partitions, so a
    failure never leaves a half-merged partition behind.
    """
    cols = [f.name for f in schema.fields]
    updates = updates.select(*cols)
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    target = read_or_empty(spark, target_path, schema).filter(_partition_filter(partition_col, touched))
    merged = latest_version(target.unionByName(updates), keys, list(order)).hint("rebalance", partition_col)
    replace_staged(merged, target_path, [partition_col], staging_root)


def replace_staged(rows: DataFrame, target_path: str, partition_cols: Sequence[str], staging_root: str) -> None:
    """Write ``rows`` to a fresh folder, swap their partitions into the table, and remove the staged copy.

    The staged copy has no partition folders, so each is made once. Its files are read back whole, so rows that
    lie together by partition stay together.
    """
    staged = _child(staging_root, f"staged-{uuid.uuid4().hex[:12]}")
    rows.write.parquet(staged)
    overwrite_partitions(rows.sparkSession.read.schema(rows.schema).parquet(staged), target_path, partition_cols)
    remove_folder(rows.sparkSession, staged)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def create_table(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write a new partitioned table (the folder must not exist yet)."""
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)
