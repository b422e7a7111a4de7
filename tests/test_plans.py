"""Plan checks: no cartesian products or nested-loop joins, Python only in the detector replay,
and look-back scans push their time bound into the Parquet scan."""

import os

import pytest

from candleforge.plans import ingest, live, marts

BATCH = {
    **{n: getattr(marts, n) for n in [
        "stg_klines", "fact_candles", "daily_candles", "hourly_candles", "daily_returns", "mart_volatility",
        "market_regime", "regime_batch_job", "lookback_candles", "unusual_volume", "volatility_scan", "top_movers",
        "top_movers_by_symbol", "price_volume_divergence", "range_anomalies", "regime_summary", "long_wicks",
        "active_symbols", "breakout_candidates", "data_health", "hourly_quote_volume", "regime_map",
        "volatility_timeline", "candle_stats", "return_histogram", "intraday_volume_profile",
        "rebased_performance", "return_correlation", "volume_dominance", "risk_return", "bull_bear_ratio",
        "market_history", "regime_feed", "stale_symbols", "thin_symbols", "accepted_values", "not_null_checks"]},
    **{n: getattr(ingest, n) for n in ["page_candles", "market_symbol_resolve", "bronze_from_pages", "top_coins",
                                       "coin_bronze_rows", "dim_coin"]},
    **{n: getattr(live, n) for n in ["frame_parse_ticks", "frame_dead_letters", "stream_symbol_normalize",
                                     "tick_publish", "tick_dead_letters", "closed_candles", "dead_letter_summary",
                                     "historical_signal_scan"]},
}
PYTHON_ALLOWED = {"historical_signal_scan"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_plan_shape(spark, data_root, name):
    plan = physical(BATCH[name](spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_look_back_reaches_the_scan(spark, data_root):
    plan = physical(marts.long_wicks(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "open_time" in scan[0] and "PushedFilters" in scan[0]
    assert "GreaterThanOrEqual(open_time" in scan[0]
