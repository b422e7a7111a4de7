"""Upkeep of stored silver: removing superseded candle versions, and setting implausible candles apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge import schemas
from candleforge.operators import silver
from candleforge.plans import marts
from candleforge.session import new_work_dir
from candleforge.sources import lake
from candleforge.sources.builds import Builds
from candleforge.sources.tables import read_table

DAY = "_partition_date"


class SilverCompaction:
    """Compacts the silver table at ``table`` (partitioned by day), one writer at a time.

    The compacted days are complete in ``journal`` before the table changes. If a run stops while it swaps them in, the
    next one swaps them in again; call ``resume`` before loading more candles after such a stop.
    """

    def __init__(self, spark: SparkSession, table: str, journal: str) -> None:
        self.spark = spark
        self.table = table
        self.journal = Builds(spark, journal)

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.table)

    def resume(self) -> None:
        """Finish the swap that a stopped run left."""
        if staged := self.journal.tables().get("days"):
            self._swap(staged)

    def _swap(self, staged: DataFrame) -> None:
        lake.overwrite_partitions(staged.hint("rebalance", DAY), self.table, [DAY])
        self.journal.publish("", [])

    def run(self) -> DataFrame:
        """Keep each candle's newest version; per day the rows before and after, exact repeats and superseded versions.

        Days with nothing to remove aren't rewritten. NULL is a value of its own in keys and repeats.
        """
        self.resume()
        distinct = self.rows().groupBy(*schemas.SILVER_COLUMNS).agg(F.count("*").alias("n"))
        counts = distinct.groupBy(DAY).agg(
            F.sum("n").alias("rows_before"),
            F.count_distinct(F.struct(*silver.CANDLE_KEY)).alias("rows_after"),
            (F.sum("n") - F.count("*")).alias("repeats"),
        )
        report = new_work_dir(self.spark, "compaction")
        counts.write.parquet(report)
        counts = self.spark.read.parquet(report)
        if days := [r[0] for r in counts.where("rows_before > rows_after").select(DAY).collect()]:
            touched = self.rows().where(F.col(DAY).isin(days) | (F.col(DAY).isNull() & F.lit(None in days)))
            build = self.journal.start()
            silver.latest_version_with_source(touched).write.parquet(f"{build}/days")
            self.journal.publish(build, ["days"])
            self._swap(self.spark.read.parquet(f"{build}/days"))
            lake.remove_folder(self.spark, build)
        volumes = self.rows().groupBy(F.col(DAY).alias("day")).agg(F.sum("volume").alias("volume"))
        found = counts.join(volumes, F.col(DAY).eqNullSafe(F.col("day")))
        superseded = F.col("rows_before") - F.col("repeats") - F.col("rows_after")
        return found.select(DAY, "rows_before", "rows_after", "repeats", superseded.alias("superseded"), "volume")


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What compacting removes, per day, from a silver table that holds every landed candle version."""
    folder = new_work_dir(spark, "silver")
    landed = silver.silver_from_bronze(read_table(spark, data_dir, "bronze_klines"), keep_source_file=True)
    lake.create_table(landed.hint("rebalance", DAY), f"{folder}/table", [DAY])
    return SilverCompaction(spark, f"{folder}/table", f"{folder}/journal").run()


def judged_candles(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """``candles`` with ``broken``, the rules that each breaks.

    ``ohlc``: high is below low, or open or close is outside of them; NULLs break nothing. ``market``: the exchange lists
    no such symbol, active or not, compared exactly.
    """
    ends = F.array("open", "close")
    outside = F.exists(ends, lambda x: F.coalesce(x > F.col("high"), F.lit(False)) | F.coalesce(x < F.col("low"), F.lit(False)))
    ohlc = outside | F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    listed = markets.select("exchange", "symbol").distinct().withColumn("_listed", F.lit(True))
    broken = F.array_compact(F.array(F.when(ohlc, F.lit("ohlc")), F.when(F.col("_listed").isNull(), F.lit("market"))))
    return candles.join(listed, ["exchange", "symbol"], "left").select(*candles.columns, broken.alias("broken"))


def store_judged(candles: DataFrame, markets: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store each candle once, as trusted or quarantined; returns both tables, the latter with ``broken``."""
    judged = judged_candles(candles, markets).withColumn("trusted", F.size("broken") == 0)
    lake.create_table(judged, path, ["trusted"])
    stored = candles.sparkSession.read.schema(judged.schema).parquet(path)
    return stored.where("trusted").select(*candles.columns), stored.where("not trusted").drop("trusted")


def candle_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle that breaks a rule, once per rule; the trusted ones are stored beside them."""
    path = new_work_dir(spark, "judged")
    _, quarantined = store_judged(marts.stg(spark, data_dir), read_table(spark, data_dir, "markets"), path)
    return quarantined.select(*silver.CANDLE_KEY, F.explode("broken").alias("rule"), "open", "high", "low", "close")
