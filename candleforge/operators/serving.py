"""Datasets behind the market dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleforge.functions.timecols import utc_date


def market_history(daily: DataFrame, mart: DataFrame) -> DataFrame:
    """Per date and symbol, exchanges pooled: mean close, total volume, mean 7-day volatility."""
    prices = daily.groupBy("trade_date", "symbol").agg(
        F.avg("day_close").alias("avg_day_close"), F.sum("day_volume").alias("total_day_volume")
    )
    vols = mart.groupBy(utc_date(F.col("window_start")).alias("trade_date"), "symbol").agg(
        F.avg("realized_vol_7d").alias("avg_vol_7d")
    )
    return prices.join(vols, ["trade_date", "symbol"], "left").select(
        "trade_date", "symbol", "avg_day_close", "total_day_volume", "avg_vol_7d"
    )


def regime_feed(regime: DataFrame, limit: int = 50) -> DataFrame:
    return (
        regime.orderBy(F.col("trade_date").desc(), "exchange", "symbol")
        .limit(limit)
        .select("exchange", "symbol", "trade_date", "regime", "realized_vol_7d", "atr_14")
    )


def live_price_feed(latest: DataFrame, limit: int = 20) -> DataFrame:
    """Newest candle of each series in the live table, then the ``limit`` most recent series."""
    t = F.col("open_time")
    series = ["exchange", "symbol", "interval"]
    newest = latest.groupBy(*series).agg(
        F.max(t).alias("open_time"),
        *[F.max_by(c, t).alias(c) for c in ("close", "high", "low", "volume", "is_closed")],
    )
    return newest.orderBy(F.col("open_time").desc(), *series).limit(limit).select(
        *series, "open_time", "close", "high", "low", "volume", "is_closed"
    )


def signal_feed(signals: DataFrame, limit: int = 100) -> DataFrame:
    return (
        signals.orderBy(F.col("detected_at").desc(), "exchange", "symbol", "interval", "open_time", "signal_type")
        .limit(limit)
        .select("detected_at", "exchange", "symbol", "interval", "open_time", "signal_type", "description", "value")
    )
