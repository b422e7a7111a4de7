"""Watchlists for research: markets of major coins, volatile markets, and markets with something going on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge import AS_OF_DEFAULT
from candleforge.operators import gold, scans
from candleforge.operators.silver import SERIES
from candleforge.plans import ingest, marts
from candleforge.session import new_work_dir

LISTED = ["watchlist", *SERIES, "reason", "value"]


def major_assets(series: DataFrame, coins: DataFrame, ranks: int = 20) -> DataFrame:
    """The markets in ``series`` whose base is one of the ``ranks`` largest coins; of coins that share a symbol, the larger."""
    largest = coins.where(F.col("market_cap_rank") <= ranks).groupBy(F.upper("symbol").alias("base")).agg(F.min("market_cap_rank").alias("value"))
    based = series.withColumn("base", F.upper(F.substring_index("symbol", "/", 1)))
    return based.join(largest, "base").select(F.lit("major").alias("watchlist"), *SERIES, F.lit("market_cap_rank").alias("reason"), F.col("value").cast("double"))


def high_volatility(volatility: DataFrame, percent: float = 100.0) -> DataFrame:
    """Markets of a volatility scan whose annualised 30-day volatility is at least ``percent``."""
    found = volatility.where(F.col("vol_30d_pct") >= percent)
    return found.select(F.lit("high_volatility").alias("watchlist"), *SERIES, F.lit("vol_30d_pct").alias("reason"), F.col("vol_30d_pct").alias("value"))


def research_candidates(volumes: DataFrame, breakouts: DataFrame, z: float = 2.0) -> DataFrame:
    """Markets with an hourly volume at least ``z`` deviations above their mean, or a price near its 30-day high or low."""
    name = F.lit("research_candidate").alias("watchlist")
    busy = volumes.where(F.col("volume_zscore") >= z).select(name, *SERIES, F.lit("volume_zscore").alias("reason"), F.col("volume_zscore").alias("value"))
    edge = breakouts.where("setup != 'mid_range'").select(name, *SERIES, F.col("setup").alias("reason"), F.col("vol_vs_avg").alias("value"))
    return busy.unionByName(edge)


def research_watchlists(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """All watchlists, one row per market and reason. The deduplicated candles are written once, as every scan reads them."""
    path = new_work_dir(spark, "watchlists")
    candles = marts.stg(spark, data_dir)
    candles.write.parquet(path)
    candles = spark.read.schema(candles.schema).parquet(path)
    fact = gold.fact_candles(candles)
    majors = major_assets(candles.select(*SERIES).distinct(), ingest.dim_coin(spark, data_dir))
    volatile = high_volatility(scans.volatility_scan(marts.mart_from_stg(candles, as_of), ordered=False))
    busy = research_candidates(scans.unusual_volume(fact, as_of, ordered=False), scans.breakout_candidates(fact, as_of, ordered=False))
    return majors.unionByName(volatile).unionByName(busy).select(*LISTED)
