"""Gold models over silver candles.

* ``fact_candles``: price change, percentage change, range, bullish flag.
* ``resample``: 1m candles rolled up to hours or days in one aggregate
  (first open / last close via ``min_by`` / ``max_by``), partially aggregated
  before the shuffle, so a hot series is combined map-side.
* ``daily_returns``, ``mart_volatility``, ``market_regime``: trailing row
  windows over the (small) daily table, one exchange per series.
* ``dim_coin``: latest known attributes per coin from daily snapshots.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candleforge.functions.rounding import round_half_even, round_half_up
from candleforge.functions.timecols import midnight, utc_date, utc_hour

SERIES = ["exchange", "symbol"]
SQRT_365 = math.sqrt(365.0)


def fact_candles(stg: DataFrame, built_at: Column | None = None) -> DataFrame:
    o, c, h, l = F.col("open"), F.col("close"), F.col("high"), F.col("low")
    return stg.filter(
        F.col("exchange").isNotNull() & F.col("symbol").isNotNull() & F.col("interval").isNotNull()
    ).select(
        "exchange", "symbol", "interval", "open_time", "close_time", "open", "high", "low", "close",
        "volume", "quote_volume", "trade_count",
        (c - o).alias("price_change"),
        round_half_even(F.try_divide(c - o, o) * F.lit(100.0), 4).alias("price_change_pct"),
        (h - l).alias("candle_range"),
        F.when(c >= o, F.lit(1)).otherwise(F.lit(0)).alias("is_bullish"),
        utc_date(F.col("open_time")).alias("_partition_date"),
        (built_at if built_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def one_minute(stg: DataFrame) -> DataFrame:
    """Silver rows of interval exactly '1m' with a known market."""
    return stg.filter(
        (F.col("interval") == "1m") & F.col("exchange").isNotNull() & F.col("symbol").isNotNull()
    )


def _rollup(df: DataFrame, bucket: Column, bucket_name: str, prefix: str) -> DataFrame:
    t = F.col("open_time")
    return df.groupBy(*SERIES, bucket.alias(bucket_name)).agg(
        F.min_by("open", t).alias(f"{prefix}open"),
        F.max("high").alias(f"{prefix}high"),
        F.min("low").alias(f"{prefix}low"),
        F.max_by("close", t).alias(f"{prefix}close"),
        F.sum("volume").alias(f"{prefix}volume"),
        F.sum("quote_volume").alias(f"{prefix}quote_volume"),
        F.sum("trade_count").cast("long").alias(f"{prefix}trade_count"),
    )


def daily_candles(candles_1m: DataFrame) -> DataFrame:
    """Daily candles of 1m candles: first open, max high, min low, last close, sums."""
    return _rollup(candles_1m, utc_date(F.col("open_time")), "trade_date", "day_")


def hourly_candles(candles_1m: DataFrame) -> DataFrame:
    return _rollup(candles_1m, utc_hour(F.col("open_time")), "hour", "")


def _market_days() -> WindowSpec:
    return Window.partitionBy(*SERIES).orderBy("trade_date")


def trailing(measure: Column, days: int) -> Column:
    """An aggregate over a market's day and up to ``days`` - 1 rows before it, whatever the calendar gaps."""
    return measure.over(_market_days().rowsBetween(1 - days, 0))


def volatility(days: int) -> Column:
    """Annualised sample deviation of the log returns of the last ``days`` rows."""
    return trailing(F.stddev_samp("log_return"), days) * F.lit(SQRT_365)


def with_returns(daily: DataFrame, first_close: Column | None = None) -> DataFrame:
    """Daily candles with ``prev_close``, the log return from it (0 if there is none) and the true range.

    A market's first row has ``first_close`` for the close before it, by default none.
    """
    rows = daily.withColumn("_day", F.row_number().over(_market_days())).withColumn("prev_close", F.lag("day_close").over(_market_days()))
    if first_close is not None:
        rows = rows.withColumn("prev_close", F.when(F.col("_day") == 1, first_close).otherwise(F.col("prev_close")))
    high, low, prev = F.col("day_high"), F.col("day_low"), F.col("prev_close")
    return rows.drop("_day").withColumns({
        "log_return": F.when(prev > 0, F.log(F.try_divide(F.col("day_close"), prev))).otherwise(F.lit(0.0)),
        "true_range": F.greatest(high - low, F.abs(high - prev), F.abs(low - prev)),
    })


def daily_returns(daily: DataFrame) -> DataFrame:
    """Log return and true range against the previous row's close (own close on the first row)."""
    rows = with_returns(daily, first_close=F.col("day_close"))
    return rows.select(*SERIES, "trade_date", "day_close", "prev_close", "log_return", "true_range")


def mart_volatility(returns: DataFrame, built_at: Column | None = None) -> DataFrame:
    """Annualised 7/30-row sample volatility and 14-row mean true range, per market and day."""
    start = midnight(F.col("trade_date"))
    return returns.select(
        *SERIES,
        F.lit("1d").alias("interval"),
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        round_half_even(volatility(7), 6).alias("realized_vol_7d"),
        round_half_even(volatility(30), 6).alias("realized_vol_30d"),
        round_half_even(trailing(F.avg("true_range"), 14), 6).alias("avg_true_range"),
        (built_at if built_at is not None else F.current_timestamp()).alias("updated_at"),
    )


#: Decimal places of the regime mart's numbers.
REGIME_PLACES = {
    "day_open": 8, "day_high": 8, "day_low": 8, "day_close": 8, "day_volume": 4, "log_return": 8,
    "realized_vol_7d": 6, "realized_vol_30d": 6, "atr_14": 8,
}


def regime_label(week: Column, usual: Column, drift: Column, vol_factor: float, trend: float) -> Column:
    """A market is volatile in a week well above its usual volatility, else it trends with the sign of its ``drift``."""
    return (
        F.when(week > vol_factor * usual, F.lit("volatile"))
        .when(F.coalesce(F.abs(drift) <= trend, F.lit(True)), F.lit("ranging"))
        .otherwise(F.when(drift > 0, F.lit("trending_up")).otherwise(F.lit("trending_down")))
    )


def market_regime(daily: DataFrame, vol_factor: float = 1.5, trend: float = 0.02, computed_at: Column | None = None) -> DataFrame:
    """Label each market-day volatile, trending_up, trending_down or ranging.

    A day's drift is how far its close lies from the mean close of 20 rows. A market's first day only feeds the
    windows. Numbers are rounded half-up; missing volatilities and ranges become 0.
    """
    average = trailing(F.avg("day_close"), 20)
    days = with_returns(daily).select(
        "*", volatility(7).alias("realized_vol_7d"), volatility(30).alias("realized_vol_30d"),
        trailing(F.avg("true_range"), 14).alias("atr_14"), F.try_divide(F.col("day_close") - average, average).alias("drift"),
    )
    usual = trailing(F.avg("realized_vol_30d"), 30)
    label = regime_label(F.col("realized_vol_7d"), usual, F.col("drift"), vol_factor, trend)
    days = days.withColumn("regime", label).where("prev_close is not null").fillna(0.0, ["realized_vol_7d", "realized_vol_30d", "atr_14"])
    return days.select(
        *SERIES,
        midnight(F.col("trade_date")).alias("trade_date"),
        *[round_half_up(name, places).alias(name) for name, places in REGIME_PLACES.items()],
        "regime",
        (computed_at if computed_at is not None else F.current_timestamp()).alias("computed_at"),
    )


def latest_mart_rows(mart: DataFrame) -> DataFrame:
    """The newest mart row per market (greatest window_start), one aggregate."""
    t = F.col("window_start")
    return mart.groupBy(*SERIES).agg(
        F.max(t).alias("window_start"),
        F.max_by("realized_vol_7d", t).alias("realized_vol_7d"),
        F.max_by("realized_vol_30d", t).alias("realized_vol_30d"),
        F.max_by("avg_true_range", t).alias("avg_true_range"),
    )


def dim_coin(snapshots: DataFrame) -> DataFrame:
    """Latest symbol, name and category per coin; the last known (non-NULL) rank."""
    d = F.col("snapshot_date")
    return snapshots.groupBy("coin_id").agg(
        F.max_by("symbol", d).alias("symbol"),
        F.max_by("name", d).alias("name"),
        F.max_by("market_cap_rank", F.when(F.col("market_cap_rank").isNotNull(), d)).alias("market_cap_rank"),
        F.max_by("category", d).cast("string").alias("category"),
        F.max(d).alias("updated_at"),
    )
