"""Notebook analyses, grouped by market (or exchange) so one job covers every series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleforge.functions.rounding import round_half_even as rnd
from candleforge.functions.timecols import ACCEPTED_INTERVALS, hour_of_day, utc_date, utc_hour
from candleforge.operators.gold import SERIES, daily_candles
from candleforge.operators.scans import DAY, HOUR, pct_change, recent_candles, trend_and_vol


def hourly_quote_volume(fact: DataFrame, as_of) -> DataFrame:
    return (
        recent_candles(fact, as_of, DAY)
        .groupBy("symbol", utc_hour(F.col("open_time")).alias("hour"))
        .agg(F.sum("quote_volume").alias("qv"))
        .select("symbol", "hour", rnd(F.col("qv") / F.lit(1_000_000.0), 2).alias("quote_vol_m"))
    )


def regime_map(fact: DataFrame, mart: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Six-way regime on the trend already rounded to one decimal."""
    tv = trend_and_vol(fact, mart, as_of, days).withColumn("trend_pct", rnd("trend", 1))
    v, t = F.col("realized_vol_30d"), F.col("trend_pct")
    regime = (
        F.when(v > F.lit(0.4),
               F.when(t > 10, F.lit("high_vol_up")).when(t < -10, F.lit("high_vol_down")).otherwise(F.lit("high_vol_sideways")))
        .otherwise(
            F.when(t > 5, F.lit("low_vol_up")).when(t < -5, F.lit("low_vol_down")).otherwise(F.lit("low_vol_sideways")))
    )
    return tv.select(*SERIES, rnd(v * F.lit(100.0), 1).alias("vol_30d"), "trend_pct", regime.alias("regime"))


def volatility_timeline(mart: DataFrame) -> DataFrame:
    return mart.select(
        *SERIES, "window_start",
        rnd(F.col("realized_vol_7d") * F.lit(100.0), 2).alias("vol_7d_pct"),
        rnd(F.col("realized_vol_30d") * F.lit(100.0), 2).alias("vol_30d_pct"),
        rnd("avg_true_range", 4).alias("atr"),
    )


def candle_stats(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    s = recent_candles(fact, as_of, days * DAY).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("total_candles"),
        F.avg("price_change_pct").alias("a"),
        F.stddev_pop("price_change_pct").alias("sd"),
        F.avg("candle_range").alias("ar"),
        F.max("candle_range").alias("mr"),
        F.sum("is_bullish").alias("bull"),
        F.avg("volume").alias("av"),
        F.max("volume").alias("mv"),
    )
    return s.select(
        *SERIES, "total_candles",
        rnd("a", 4).alias("avg_pct_change"),
        rnd("sd", 4).alias("std_pct_change"),
        rnd("ar", 4).alias("avg_range"),
        rnd("mr", 4).alias("max_range"),
        rnd(F.col("bull") / F.col("total_candles") * F.lit(100.0), 1).alias("pct_bullish"),
        rnd("av", 2).alias("avg_volume"),
        rnd("mv", 2).alias("max_volume"),
    )


def return_histogram(fact: DataFrame, as_of, days: int = 30, bins: int = 100, clip: float = 5.0) -> DataFrame:
    """Equal-width histogram of 1m percentage changes between each market's min and max.

    Bounds are one row per market, joined back to the values; counts are a
    partially aggregated ``groupBy`` per bucket.
    """
    x = F.col("price_change_pct")
    values = recent_candles(fact, as_of, days * DAY).filter(x.isNotNull() & (F.abs(x) < F.lit(clip))).select(*SERIES, x.alias("x"))
    bounds = values.groupBy(*SERIES).agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    raw = F.floor(F.try_divide(F.col("x") - F.col("lo"), F.col("width"))) + F.lit(1)
    bucket = F.when(F.col("width") == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    counted = values.join(bounds, SERIES, "inner").groupBy(*SERIES, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("candles"), F.first("lo").alias("lo"), F.first("width").alias("width")
    )
    low = F.col("lo") + (F.col("bucket") - F.lit(1)) * F.col("width")
    return counted.select(
        *SERIES, "bucket", low.alias("bin_low"), (low + F.col("width")).alias("bin_high"), "candles"
    )


def intraday_volume_profile(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    t = F.col("open_time")
    per_day = recent_candles(fact, as_of, days * DAY).groupBy(
        *SERIES, utc_date(t).alias("d"), hour_of_day(t).alias("hour_of_day")
    ).agg(F.sum("quote_volume").alias("qv"))
    return per_day.groupBy(*SERIES, "hour_of_day").agg(rnd(F.avg("qv"), 0).alias("avg_hourly_vol"))


def daily_closes(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Close of the latest 1m candle of each UTC date in the window."""
    return daily_candles(recent_candles(fact, as_of, days * DAY)).select(*SERIES, "trade_date", "day_close")


def rebased_performance(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    closes = daily_closes(fact, as_of, days)
    w = Window.partitionBy(*SERIES)
    first = F.min_by("day_close", "trade_date").over(w)
    return closes.select(
        *SERIES, "trade_date", "day_close",
        (F.try_divide(F.col("day_close"), first) * F.lit(100.0)).alias("rebased"),
    )


def return_correlation(fact: DataFrame, as_of, days: int = 30, block_size: int = 64) -> DataFrame:
    """Pearson correlation of daily log returns for every ordered pair of symbols per exchange.

    Returns are taken over each exchange's shared date index and only dates on
    which every symbol has a return are kept.  Each symbol then becomes one
    row holding its return vector (bounded by the window's days), and pairs
    are formed in blocks: symbols are hashed into ``ceil(n / block_size)``
    blocks per exchange and block pairs are joined, so a large exchange is
    spread over many tasks instead of one.
    """
    closes = daily_closes(fact, as_of, days).filter(F.col("day_close").isNotNull())
    by_exchange = Window.partitionBy("exchange").orderBy("trade_date")
    dates = closes.select("exchange", "trade_date").distinct().withColumn(
        "prev_date", F.lag("trade_date").over(by_exchange)
    )
    symbols = closes.groupBy("exchange").agg(F.countDistinct("symbol").alias("n_symbols"))
    prev = closes.select("exchange", "symbol", F.col("trade_date").alias("prev_date"), F.col("day_close").alias("prev_close"))
    returns = (
        closes.join(dates, ["exchange", "trade_date"], "inner")
        .join(prev, ["exchange", "symbol", "prev_date"], "inner")
        .withColumn("ret", F.log(F.try_divide(F.col("day_close"), F.col("prev_close"))))
        .filter(F.col("ret").isNotNull())
    )
    complete = returns.groupBy("exchange", "trade_date").agg(F.count(F.lit(1)).alias("n")).join(
        symbols, "exchange"
    ).filter(F.col("n") == F.col("n_symbols")).select("exchange", "trade_date")
    kept = returns.join(complete, ["exchange", "trade_date"], "left_semi")
    vectors = kept.groupBy("exchange", "symbol").agg(
        F.array_sort(F.collect_list(F.struct("trade_date", "ret"))).alias("pts")
    ).select("exchange", "symbol", F.transform("pts", lambda p: p["ret"]).alias("r"))
    # Symbols with no kept date still appear, with an empty vector.
    all_symbols = closes.select("exchange", "symbol").distinct()
    vectors = all_symbols.join(vectors, ["exchange", "symbol"], "left").withColumn(
        "r", F.coalesce(F.col("r"), F.array().cast("array<double>"))
    )
    n_blocks = symbols.select("exchange", F.greatest(F.lit(1), F.ceil(F.col("n_symbols") / F.lit(block_size))).cast("int").alias("nb"))
    blocked = vectors.join(n_blocks, "exchange").withColumn("blk", F.pmod(F.xxhash64("symbol"), F.col("nb")).cast("int"))
    left = blocked.select(
        "exchange", F.col("symbol").alias("symbol_a"), F.col("r").alias("ra"), F.col("blk").alias("blk_a"),
        F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("blk_b"),
    )
    right = blocked.select(
        "exchange", F.col("symbol").alias("symbol_b"), F.col("r").alias("rb"), F.col("blk").alias("blk_b"),
        F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("blk_a"),
    )
    pairs = left.join(right, ["exchange", "blk_a", "blk_b"], "inner").filter("symbol_a <= symbol_b")
    once = pairs.select("exchange", "symbol_a", "symbol_b", _pearson(F.col("ra"), F.col("rb")).alias("correlation"))
    mirrored = once.filter("symbol_a < symbol_b").select(
        "exchange", F.col("symbol_b").alias("symbol_a"), F.col("symbol_a").alias("symbol_b"), "correlation"
    )
    return once.unionByName(mirrored)


def _pearson(a, b):
    n = F.size(a)
    zero = F.lit(0.0)
    ma = F.aggregate(a, zero, lambda acc, x: acc + x) / n
    mb = F.aggregate(b, zero, lambda acc, x: acc + x) / n
    da = F.transform(a, lambda x: x - ma)
    db = F.transform(b, lambda x: x - mb)
    sxy = F.aggregate(F.zip_with(da, db, lambda x, y: x * y), zero, lambda acc, x: acc + x)
    sxx = F.aggregate(da, zero, lambda acc, x: acc + x * x)
    syy = F.aggregate(db, zero, lambda acc, x: acc + x * x)
    varies = (F.array_min(a) < F.array_max(a)) & (F.array_min(b) < F.array_max(b))
    return F.when((n >= 2) & varies & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def volume_dominance(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    s = recent_candles(fact, as_of, days * DAY).groupBy(*SERIES).agg(F.sum("quote_volume").alias("qv"))
    total = F.sum("qv").over(Window.partitionBy("exchange"))
    return s.select(
        *SERIES,
        rnd(F.col("qv") / F.lit(1_000_000.0), 1).alias("total_vol_m"),
        rnd(F.try_divide(F.col("qv") * F.lit(100.0), total), 1).alias("vol_share_pct"),
    ).orderBy(F.col("total_vol_m").desc_nulls_last(), *SERIES)


def risk_return(fact: DataFrame, mart: DataFrame, as_of, days: int = 30) -> DataFrame:
    tv = trend_and_vol(fact, mart, as_of, days)
    return tv.select(
        *SERIES,
        rnd(F.col("realized_vol_30d") * F.lit(100.0), 1).alias("vol_30d_pct"),
        rnd("trend", 1).alias("return_30d"),
    )


def bull_bear_ratio(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    s = recent_candles(fact, as_of, days * DAY).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("total"), F.sum("is_bullish").alias("bull")
    )
    return s.select(
        *SERIES, "total",
        rnd(F.col("bull") * F.lit(100.0) / F.col("total"), 1).alias("pct_bull"),
        rnd((F.lit(1.0) - F.col("bull") / F.col("total")) * F.lit(100.0), 1).alias("pct_bear"),
    ).orderBy(F.col("pct_bull").desc(), *SERIES)


def exchange_spread(stg: DataFrame) -> DataFrame:
    """Per symbol and hour, where its price was lowest and highest and how far apart, if two exchanges had one.

    An exchange's price is the close of the candle that closed last in the hour, of whatever interval.
    """
    priced = stg.where((F.col("close") > 0) & (F.col("close") < float("inf")) & F.col("interval").isin(ACCEPTED_INTERVALS))
    priced = priced.where("exchange is not null and symbol is not null")
    last = F.struct(-F.unix_seconds("close_time"), -F.unix_seconds("open_time"), "interval")
    prices = priced.groupBy("symbol", utc_hour(F.col("close_time")).alias("hour"), "exchange").agg(F.min_by("close", last).alias("price"))
    found = prices.groupBy("symbol", "hour").agg(
        F.count("*").alias("exchanges"),
        F.min(F.struct("price", "exchange")).alias("low"),
        F.min(F.struct((-F.col("price")).alias("price"), "exchange")).alias("high"),
    )
    low, high = F.col("low.price"), -F.col("high.price")
    return found.where("exchanges > 1").select(
        "symbol", "hour", "exchanges", F.col("low.exchange").alias("low_exchange"), low.alias("low_price"),
        F.col("high.exchange").alias("high_exchange"), high.alias("high_price"), ((high - low) / low * 100).alias("spread_pct"),
    )
