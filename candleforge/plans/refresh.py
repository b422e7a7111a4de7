"""Daily candles and the volatility mart, kept stored and brought up to date in part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.functions.timecols import as_epoch_seconds, midnight, ts_lit, utc_date_of_ms
from candleforge.operators import gold, silver
from candleforge.session import new_work_dir
from candleforge.sources.builds import Builds
from candleforge.sources.tables import read_table

MARKET_DAY = [*gold.SERIES, "trade_date"]
DAY_FIGURES = ["day_open", "day_high", "day_low", "day_close", "day_volume"]
MART_FIGURES = ["realized_vol_7d", "realized_vol_30d", "avg_true_range"]
LAST_RUN = "2026-11-30 00:00:00"


def _one_minute(bronze: DataFrame) -> DataFrame:
    rows = bronze.where("interval = '1m' and exchange is not null and symbol is not null")
    return rows.withColumn("trade_date", utc_date_of_ms(F.col("open_time")))


def _store(builds: Builds, daily: DataFrame) -> dict[str, DataFrame]:
    """Store daily candles and the mart made of them as a new build."""
    build = builds.start()
    daily.write.parquet(f"{build}/daily_candles")
    stored = builds.spark.read.schema(daily.schema).parquet(f"{build}/daily_candles")
    gold.mart_volatility(gold.daily_returns(stored)).write.parquet(f"{build}/mart_volatility")
    builds.publish(build, ["daily_candles", "mart_volatility"])
    return builds.tables()


def build_daily(builds: Builds, bronze: DataFrame) -> dict[str, DataFrame]:
    """Roll all of ``bronze`` up and store both tables."""
    return _store(builds, gold.daily_candles(silver.stg_klines(_one_minute(bronze))))


def refresh_daily(builds: Builds, bronze: DataFrame, last_run) -> DataFrame:
    """Take in what ``bronze`` got after ``last_run``, and return the market-days whose figures changed.

    Only market-days with new rows are rolled up again. The mart's windows run anew over the daily table, which has one
    small row per market-day, as a late candle also changes later days.
    """
    before = builds.tables()
    rows = _one_minute(bronze)
    touched = rows.where(F.col("ingested_at") > ts_lit(as_epoch_seconds(last_run))).select(*MARKET_DAY).distinct()
    again = gold.daily_candles(silver.stg_klines(rows.join(touched, MARKET_DAY, "left_semi")))
    kept = before["daily_candles"].join(touched, MARKET_DAY, "left_anti")
    after = _store(builds, kept.unionByName(again))
    return changed_days(_figures(before), _figures(after))


def _figures(tables: dict[str, DataFrame]) -> DataFrame:
    days = tables["daily_candles"].withColumn("window_start", midnight(F.col("trade_date")))
    mart = tables["mart_volatility"].select(*gold.SERIES, "window_start", *MART_FIGURES)
    return days.join(mart, [*gold.SERIES, "window_start"]).select(*MARKET_DAY, *DAY_FIGURES, *MART_FIGURES)


def _differ(a: Column, b: Column) -> Column:
    """More than rounding apart; a missing number equals only a missing one."""
    apart = F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, a.isNull() != b.isNull())


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks (``new``) or has with other figures (``changed``)."""
    figures = [*DAY_FIGURES, *MART_FIGURES]
    old = before.select(*MARKET_DAY, F.struct(*figures).alias("old"))
    changed = F.lit(False)
    for name in figures:
        changed |= _differ(F.col(name), F.col(f"old.{name}"))
    change = F.when(F.col("old").isNull(), "new").when(changed, "changed")
    rows = after.join(old, MARKET_DAY, "left").withColumn("change", change).where("change is not null")
    return rows.select(*MARKET_DAY, "change", *figures)


def late_data_refresh(spark: SparkSession, data_dir: str, last_run=LAST_RUN) -> DataFrame:
    """Store the tables as they were at ``last_run``, then refresh them with everything that came later."""
    bronze = read_table(spark, data_dir, "bronze_klines")
    builds = Builds(spark, new_work_dir(spark, "daily"))
    build_daily(builds, bronze.where(F.col("ingested_at") <= ts_lit(as_epoch_seconds(last_run))))
    return refresh_daily(builds, bronze, last_run)
