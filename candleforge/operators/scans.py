"""The ten research scans over the candle fact.

Each scan reads 1m fact candles with ``as_of - look-back <= open_time <= as_of``
(``as_of`` is explicit so results reproduce), aggregates per market with
partial aggregation, and rounds on output only.  Z-scores use the population
standard deviation, include the scored row, and are NULL when it is 0.
Top-k scans end in ``orderBy().limit()``, planned as a take-ordered operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleforge.functions.rounding import round_half_even as rnd
from candleforge.functions.timecols import as_epoch_seconds, ts_lit, utc_hour
from candleforge.operators.gold import SERIES, daily_candles, hourly_candles, latest_mart_rows

HOUR = 3_600
DAY = 86_400


def recent_candles(fact: DataFrame, as_of, seconds: int, interval: str = "1m") -> DataFrame:
    """Fact candles of one interval with ``as_of - seconds <= open_time <= as_of``."""
    end = as_epoch_seconds(as_of)
    t = F.col("open_time")
    return fact.filter(
        (F.col("interval") == interval) & (t >= ts_lit(end - seconds)) & (t <= ts_lit(end))
    )


def present(df: DataFrame, ordered: bool, *order) -> DataFrame:
    """Sort for presentation, or leave unsorted when the caller combines results (a sort is a shuffle)."""
    return df.orderBy(*order) if ordered else df


def pct_change(first: Column, last: Column) -> Column:
    return F.try_divide(last - first, first) * F.lit(100.0)


def unusual_volume(fact: DataFrame, as_of, days: int = 30, min_z: float | None = None, ordered: bool = True) -> DataFrame:
    hourly = recent_candles(fact, as_of, days * DAY).groupBy(*SERIES, utc_hour(F.col("open_time")).alias("hour")).agg(
        F.sum("volume").alias("vol"), F.sum("quote_volume").alias("quote_vol")
    )
    stats = hourly.groupBy(*SERIES).agg(
        F.max_by("vol", "hour").alias("last_vol"),
        F.max_by("quote_vol", "hour").alias("last_quote_vol"),
        F.avg("vol").alias("mean_vol"),
        F.stddev_pop("vol").alias("std_vol"),
    )
    z = F.try_divide(F.col("last_vol") - F.col("mean_vol"), F.col("std_vol"))
    out = stats.select(
        *SERIES,
        rnd("last_vol", 2).alias("last_hour_vol"),
        rnd("last_quote_vol", 0).alias("last_hour_quote_vol"),
        rnd("mean_vol", 2).alias("avg_hourly_vol"),
        rnd(z, 2).alias("volume_zscore"),
        z.alias("_z"),
    )
    if min_z is not None:
        out = out.filter(F.col("_z") > F.lit(min_z))
    return present(out, ordered, F.col("_z").desc_nulls_last(), *SERIES).drop("_z")


def volatility_scan(mart: DataFrame, ordered: bool = True) -> DataFrame:
    latest = latest_mart_rows(mart)
    v7, v30 = F.col("realized_vol_7d"), F.col("realized_vol_30d")
    out = latest.select(
        *SERIES,
        rnd(v7 * F.lit(100.0), 2).alias("vol_7d_pct"),
        rnd(v30 * F.lit(100.0), 2).alias("vol_30d_pct"),
        rnd(F.try_divide(v7, v30), 2).alias("vol_ratio"),
        rnd("avg_true_range", 4).alias("atr_14d"),
        F.col("window_start").alias("as_of_date"),
    )
    return present(out, ordered, F.col("vol_7d_pct").desc_nulls_last(), *SERIES)


def volatility_scan_notebook(mart: DataFrame) -> DataFrame:
    latest = latest_mart_rows(mart)
    return latest.select(
        *SERIES,
        rnd(F.col("realized_vol_7d") * F.lit(100.0), 1).alias("vol_7d_pct"),
        rnd(F.col("realized_vol_30d") * F.lit(100.0), 1).alias("vol_30d_pct"),
        "window_start",
    ).orderBy(F.col("vol_30d_pct").desc_nulls_last(), *SERIES)


def _window_summary(candles: DataFrame, keys: list[str]) -> DataFrame:
    t = F.col("open_time")
    return candles.groupBy(*keys).agg(
        F.min_by("open", t).alias("first_open"),
        F.max_by("close", t).alias("last_close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    )


def top_movers(fact: DataFrame, as_of, hours: int = 24, ordered: bool = True) -> DataFrame:
    s = _window_summary(recent_candles(fact, as_of, hours * HOUR), SERIES)
    change = pct_change(F.col("first_open"), F.col("last_close"))
    out = s.select(
        *SERIES,
        rnd("first_open", 4).alias("open_24h"),
        rnd("last_close", 4).alias("close_24h"),
        rnd("high", 4).alias("high_24h"),
        rnd("low", 4).alias("low_24h"),
        rnd(change, 2).alias("pct_change_24h"),
        rnd("volume", 0).alias("volume_24h"),
        rnd("quote_volume", 0).alias("quote_volume_24h"),
        F.abs(change).alias("_abs"),
    )
    return present(out, ordered, F.col("_abs").desc_nulls_last(), *SERIES).drop("_abs")


def top_movers_by_symbol(fact: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Top movers with exchanges pooled per symbol.

    Markets are summarised first; the per-symbol step then picks, among that
    symbol's few exchanges, the earliest open (ties: smaller exchange) and the
    latest close (ties: greater exchange).
    """
    per_market = _window_summary(recent_candles(fact, as_of, hours * HOUR), SERIES)
    by_symbol = per_market.groupBy("symbol").agg(
        F.min_by("first_open", F.struct(F.col("first_time"), F.col("exchange"))).alias("open_24h"),
        F.max_by("last_close", F.struct(F.col("last_time"), F.col("exchange"))).alias("close_24h"),
        F.sum("quote_volume").alias("quote_volume"),
    )
    change = pct_change(F.col("open_24h"), F.col("close_24h"))
    return by_symbol.select(
        "symbol",
        "open_24h",
        "close_24h",
        rnd(change, 2).alias("pct_change_24h"),
        rnd(F.col("quote_volume") / F.lit(1_000_000.0), 2).alias("quote_vol_m"),
        F.abs(change).alias("_abs"),
    ).orderBy(F.col("_abs").desc_nulls_last(), "symbol").drop("_abs")


def price_volume_divergence(fact: DataFrame, as_of, days: int = 7, ordered: bool = True) -> DataFrame:
    hourly = hourly_candles(recent_candles(fact, as_of, days * DAY))
    move = pct_change(F.col("open"), F.col("close"))
    per_market = Window.partitionBy(*SERIES)
    scored = hourly.withColumn("move", move).withColumns(
        {
            "mean_vol": F.avg("volume").over(per_market),
            "std_vol": F.stddev_pop("volume").over(per_market),
            "avg_move": F.avg(F.abs(F.col("move"))).over(per_market),
        }
    ).withColumn("z", F.try_divide(F.col("volume") - F.col("mean_vol"), F.col("std_vol")))
    am, z = F.abs(F.col("move")), F.col("z")
    kind = (
        F.when((am < F.lit(0.3) * F.col("avg_move")) & (z > F.lit(1.5)), F.lit("high_vol_low_move"))
        .when((am > F.lit(2.0) * F.col("avg_move")) & (z < F.lit(-0.5)), F.lit("high_move_low_vol"))
    )
    out = (
        scored.withColumn("divergence_type", kind)
        .filter(F.col("divergence_type").isNotNull())
        .select(
            *SERIES, "hour",
            rnd("move", 3).alias("price_move_pct"),
            rnd("volume", 0).alias("volume"),
            rnd("z", 2).alias("vol_zscore"),
            rnd("avg_move", 3).alias("avg_move_pct"),
            "divergence_type",
            F.abs(z).alias("_absz"),
        )
    )
    return present(out, ordered, F.col("hour").desc(), F.col("_absz").desc_nulls_last(), *SERIES).drop("_absz")


def range_anomalies(fact: DataFrame, as_of, z: float = 3.0, limit: int = 50) -> DataFrame:
    """Candles of the last 24 h whose range z-score against the last 7 days exceeds ``z``.

    The weekly statistics are one row per market and are joined back to the
    day's candles (Spark broadcasts them when their measured size allows).
    """
    stats = recent_candles(fact, as_of, 7 * DAY).groupBy(*SERIES).agg(
        F.avg("candle_range").alias("mean_range"), F.stddev_pop("candle_range").alias("std_range")
    )
    day = recent_candles(fact, as_of, DAY)
    scored = day.join(stats, SERIES, "inner").withColumn(
        "zr", F.try_divide(F.col("candle_range") - F.col("mean_range"), F.col("std_range"))
    )
    return (
        scored.filter(F.col("zr") > F.lit(z))
        .orderBy(F.col("zr").desc(), *SERIES, "open_time")
        .limit(limit)
        .select(
            *SERIES, "open_time",
            rnd("open", 4).alias("open"), rnd("high", 4).alias("high"),
            rnd("low", 4).alias("low"), rnd("close", 4).alias("close"),
            rnd("candle_range", 4).alias("range"),
            rnd("zr", 2).alias("range_zscore"),
            "is_bullish",
        )
    )


def trend_and_vol(fact: DataFrame, mart: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per market: first/last daily close of the window, the trend between them, and the latest mart row."""
    daily = daily_candles(recent_candles(fact, as_of, days * DAY))
    d = F.col("trade_date")
    trend = daily.groupBy(*SERIES).agg(
        F.min_by("day_close", d).alias("first_close"), F.max_by("day_close", d).alias("last_close")
    ).withColumn("trend", pct_change(F.col("first_close"), F.col("last_close")))
    return trend.join(latest_mart_rows(mart), SERIES, "inner")


def _three_band(t: Column, prefix: str, band: float, up: str, down: str, flat: str) -> Column:
    return (
        F.when(t > F.lit(band), F.lit(f"{prefix}{up}"))
        .when(t < F.lit(-band), F.lit(f"{prefix}{down}"))
        .otherwise(F.lit(f"{prefix}{flat}"))
    )


def regime_summary(fact: DataFrame, mart: DataFrame, as_of, days: int = 30, ordered: bool = True) -> DataFrame:
    tv = trend_and_vol(fact, mart, as_of, days)
    v, t = F.col("realized_vol_30d"), F.col("trend")
    labels = ("_uptrend", "_downtrend", "_sideways")
    regime = (
        F.when(v > F.lit(0.6), _three_band(t, "high_vol", 10, *labels))
        .when(v < F.lit(0.2), _three_band(t, "low_vol", 5, *labels))
        .otherwise(_three_band(t, "mid_vol", 10, *labels))
    )
    out = tv.select(
        *SERIES,
        rnd(v * F.lit(100.0), 1).alias("vol_30d_pct"),
        rnd(t, 1).alias("trend_30d_pct"),
        F.col("avg_true_range").alias("atr"),
        regime.alias("regime"),
    )
    return present(out, ordered, F.col("vol_30d_pct").desc_nulls_last(), *SERIES)


def long_wicks(fact: DataFrame, as_of, ratio: float = 2.0, limit: int = 50) -> DataFrame:
    o, c, h, l = F.col("open"), F.col("close"), F.col("high"), F.col("low")
    day = recent_candles(fact, as_of, DAY).withColumns(
        {
            "body": F.abs(c - o),
            "upper_wick": h - F.greatest(o, c),
            "lower_wick": F.least(o, c) - l,
        }
    ).filter(F.col("body") > 0)
    day = day.withColumns(
        {
            "ur": F.try_divide(F.col("upper_wick"), F.col("body")),
            "lr": F.try_divide(F.col("lower_wick"), F.col("body")),
        }
    ).filter((F.col("ur") > F.lit(ratio)) | (F.col("lr") > F.lit(ratio)))
    return (
        day.orderBy(F.greatest("ur", "lr").desc(), *SERIES, "open_time")
        .limit(limit)
        .select(
            *SERIES, "open_time",
            rnd("open", 4).alias("open"), rnd("high", 4).alias("high"),
            rnd("low", 4).alias("low"), rnd("close", 4).alias("close"),
            rnd("body", 4).alias("body"),
            rnd("upper_wick", 4).alias("upper_wick"),
            rnd("lower_wick", 4).alias("lower_wick"),
            rnd("ur", 2).alias("upper_wick_ratio"),
            rnd("lr", 2).alias("lower_wick_ratio"),
            F.when(c >= o, F.lit("bullish")).otherwise(F.lit("bearish")).alias("candle_dir"),
        )
    )


def active_symbols(fact: DataFrame, as_of, hours: tuple[int, ...] = (1, 4, 24), ordered: bool = True) -> DataFrame:
    """Activity over several horizons in one aggregate (conditional sums and first/last picks)."""
    end = as_epoch_seconds(as_of)
    t = F.col("open_time")
    candles = recent_candles(fact, as_of, max(hours) * HOUR)
    aggs = []
    for n in hours:
        inside = t >= ts_lit(end - n * HOUR)
        aggs += [
            F.coalesce(F.sum(F.when(inside, F.col("volume"))), F.lit(0.0)).alias(f"v{n}"),
            F.coalesce(F.sum(F.when(inside, F.col("quote_volume"))), F.lit(0.0)).alias(f"q{n}"),
            F.min_by("open", F.when(inside, t)).alias(f"o{n}"),
            F.max_by("close", F.when(inside, t)).alias(f"c{n}"),
        ]
    s = candles.groupBy(*SERIES).agg(*aggs)
    cols = [*SERIES]
    for n in hours:
        cols.append(rnd(f"v{n}", 0).alias(f"vol_{n}h"))
        if n == min(hours):
            cols.append(rnd(f"q{n}", 0).alias(f"qvol_{n}h"))
        cols.append(rnd(pct_change(F.col(f"o{n}"), F.col(f"c{n}")), 2).alias(f"move_pct_{n}h"))
    cols.append(rnd(f"q{max(hours)}", 0).alias(f"qvol_{max(hours)}h"))
    return present(s.select(*cols), ordered, F.col(f"qvol_{max(hours)}h").desc(), *SERIES)


def breakout_candidates(fact: DataFrame, as_of, days: int = 30, near: float = 0.005, ordered: bool = True) -> DataFrame:
    daily = daily_candles(recent_candles(fact, as_of, days * DAY))
    d = F.col("trade_date")
    s = daily.groupBy(*SERIES).agg(
        F.max("day_high").alias("high_30d"),
        F.min("day_low").alias("low_30d"),
        F.avg("day_volume").alias("avg_vol"),
        F.max_by("day_close", d).alias("last_close"),
        F.max_by("day_volume", d).alias("last_vol"),
    )
    hi, lo, last = F.col("high_30d"), F.col("low_30d"), F.col("last_close")
    dh = F.try_divide(hi - last, hi)
    dl = F.try_divide(last - lo, lo)
    vr = F.try_divide(F.col("last_vol"), F.col("avg_vol"))
    setup = (
        F.when((dh < F.lit(near)) & (F.col("last_vol") > F.lit(1.2) * F.col("avg_vol")), F.lit("near_high_high_vol"))
        .when(dh < F.lit(near), F.lit("near_high"))
        .when(dl < F.lit(near), F.lit("near_low"))
        .otherwise(F.lit("mid_range"))
    )
    out = s.select(
        *SERIES,
        rnd(last, 4).alias("last_close"),
        rnd(hi, 4).alias("high_30d"),
        rnd(lo, 4).alias("low_30d"),
        rnd(dh * F.lit(100.0), 2).alias("pct_from_high"),
        rnd(dl * F.lit(100.0), 2).alias("pct_from_low"),
        rnd(vr, 2).alias("vol_vs_avg"),
        setup.alias("setup"),
        (dh * F.lit(100.0)).alias("_dh"),
    )
    return present(out, ordered, "setup", F.col("_dh").asc_nulls_last(), *SERIES).drop("_dh")


# Expected candles per 30 days for the intervals whose completeness is reported.
EXPECTED_PER_30_DAYS = {"1m": 43_200, "1h": 720, "1d": 30}


def data_health(stg: DataFrame, as_of, stale_after_seconds: int = 300) -> DataFrame:
    end = as_epoch_seconds(as_of)
    s = stg.filter(F.col("open_time") <= ts_lit(end)).groupBy("exchange", "symbol", "interval").agg(
        F.count(F.lit(1)).alias("total_candles"),
        F.min("open_time").alias("earliest"),
        F.max("open_time").alias("latest"),
    )
    since = (F.lit(end) - F.unix_seconds(F.col("latest"))).cast("long")
    expected = F.lit(None).cast("double")
    for label, n in reversed(list(EXPECTED_PER_30_DAYS.items())):
        expected = F.when(F.col("interval") == label, F.lit(float(n))).otherwise(expected)
    return s.select(
        "exchange", "symbol", "interval", "total_candles", "earliest", "latest",
        since.alias("seconds_since_last"),
        rnd(F.col("total_candles") / expected * F.lit(100.0), 1).alias("completeness_pct"),
        F.when(since > F.lit(stale_after_seconds), F.lit("STALE")).otherwise(F.lit("OK")).alias("freshness_status"),
    )
