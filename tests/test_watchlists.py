"""Watchlists at their thresholds. All rows are made up for the tests."""

from candleforge.plans import watchlists


def listed(rows):
    return sorted((r.symbol, r.reason, r.value) for r in rows.collect())


def test_majors_take_the_larger_of_coins_that_share_a_symbol(spark):
    series = spark.createDataFrame([("ex", s) for s in ("BTC/USDT", "btc/eth", "DOGE/BTC", "NEW/X", None)], "exchange string, symbol string")
    coins = spark.createDataFrame([("BTC", 20), ("btc", 2), ("DOGE", 21), ("NEW", None)], "symbol string, market_cap_rank int")
    assert listed(watchlists.major_assets(series, coins)) == [("BTC/USDT", "market_cap_rank", 2.0), ("btc/eth", "market_cap_rank", 2.0)]


def test_volatile_and_busy_markets(spark):
    volatility = spark.createDataFrame([("ex", "A", 100.0), ("ex", "B", 99.99), ("ex", "C", None)], "exchange string, symbol string, vol_30d_pct double")
    assert listed(watchlists.high_volatility(volatility)) == [("A", "vol_30d_pct", 100.0)]
    volumes = spark.createDataFrame([("ex", "A", 2.0), ("ex", "B", 1.99), ("ex", "C", None)], "exchange string, symbol string, volume_zscore double")
    edges = spark.createDataFrame([("ex", "A", "near_low", 0.5), ("ex", "B", "mid_range", 3.0)], "exchange string, symbol string, setup string, vol_vs_avg double")
    assert listed(watchlists.research_candidates(volumes, edges)) == [("A", "near_low", 0.5), ("A", "volume_zscore", 2.0)]
