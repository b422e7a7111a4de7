"""Batch forms of the analyst notebooks, the morning scan batch and the dashboard refresh.

Each job computes several reports from one shared input and returns them in
long form: ``report`` (the dataset name), ``exchange``, ``symbol`` and
``row`` (the report row as JSON text).  The deduplicated candles are written
once to the checkpoint folder (``DataFrame.checkpoint``), so every report
reads them instead of re-deduplicating bronze; the candle fact and the mart
are cheap projections and aggregates of that table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge import AS_OF_DEFAULT
from candleforge.operators import analysis, gold, scans, serving
from candleforge.plans import live, marts
from candleforge.session import checkpoint_root


def long_form(reports: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in reports.items():
        cols = df.columns
        parts.append(df.select(
            F.lit(name).alias("report"),
            (F.col("exchange") if "exchange" in cols else F.lit(None).cast("string")).alias("exchange"),
            (F.col("symbol") if "symbol" in cols else F.lit(None).cast("string")).alias("symbol"),
            F.to_json(F.struct(*cols)).alias("row"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_inputs(spark: SparkSession, data_dir: str, as_of):
    """Staging candles checkpointed once; the fact and the mart every report reads derive from it."""
    checkpoint_root(spark)
    stg = marts.stg(spark, data_dir).checkpoint()
    return stg, gold.fact_candles(stg), marts.mart_from_stg(stg, as_of)


def daily_market_scan(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    _, fact, mart = shared_inputs(spark, data_dir, as_of)
    return long_form({
        "top_movers_by_symbol": scans.top_movers_by_symbol(fact, as_of),
        "volatility_scan_notebook": scans.volatility_scan_notebook(mart),
        "hourly_quote_volume": analysis.hourly_quote_volume(fact, as_of),
        "regime_map": analysis.regime_map(fact, mart, as_of),
    })


def asset_deep_dive(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT, days: int = 30) -> DataFrame:
    _, fact, mart = shared_inputs(spark, data_dir, as_of)
    return long_form({
        "daily_candles": gold.daily_candles(scans.recent_candles(fact, as_of, days * scans.DAY)),
        "volatility_timeline": analysis.volatility_timeline(mart),
        "candle_stats": analysis.candle_stats(fact, as_of, days),
        "return_histogram": analysis.return_histogram(fact, as_of, days),
        "intraday_volume_profile": analysis.intraday_volume_profile(fact, as_of, days),
    })


def cross_asset_comparison(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT, days: int = 30) -> DataFrame:
    _, fact, mart = shared_inputs(spark, data_dir, as_of)
    return long_form({
        "rebased_performance": analysis.rebased_performance(fact, as_of, days),
        "return_correlation": analysis.return_correlation(fact, as_of, days),
        "volume_dominance": analysis.volume_dominance(fact, as_of, days),
        "risk_return": analysis.risk_return(fact, mart, as_of, days),
        "bull_bear_ratio": analysis.bull_bear_ratio(fact, as_of, days),
    })


def research_scan_suite(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """The ten saved research scans at one ``as_of`` over one shared candle fact."""
    stg, fact, mart = shared_inputs(spark, data_dir, as_of)
    return long_form({
        "unusual_volume": scans.unusual_volume(fact, as_of, ordered=False),
        "volatility_scan": scans.volatility_scan(mart, ordered=False),
        "top_movers": scans.top_movers(fact, as_of, ordered=False),
        "price_volume_divergence": scans.price_volume_divergence(fact, as_of, ordered=False),
        "range_anomalies": scans.range_anomalies(fact, as_of),
        "regime_summary": scans.regime_summary(fact, mart, as_of, ordered=False),
        "long_wicks": scans.long_wicks(fact, as_of),
        "active_symbols": scans.active_symbols(fact, as_of, ordered=False),
        "breakout_candidates": scans.breakout_candidates(fact, as_of, ordered=False),
        "data_health": scans.data_health(stg, as_of),
    })


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset behind the dashboard: history, volatility, regimes, live prices and signals."""
    stg = marts.stg(spark, data_dir).checkpoint()
    daily = marts.daily_from_stg(stg).checkpoint()
    mart = gold.mart_volatility(gold.daily_returns(daily))
    consumer = live.run_consumer(spark, data_dir)
    return long_form({
        "market_history": serving.market_history(daily, mart),
        "volatility": mart,
        "regime_feed": serving.regime_feed(gold.market_regime(daily)),
        "live_price_feed": serving.live_price_feed(consumer.live_table()),
        "signal_feed": serving.signal_feed(consumer.signals_table()),
    })
