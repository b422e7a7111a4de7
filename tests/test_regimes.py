"""Regime labels and returns of daily candles, worked out by hand. The prices are made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from candleforge.operators import gold

DAILY = "exchange string, symbol string, trade_date date, day_open double, day_high double, day_low double, day_close double, day_volume double"


def days(spark, **closes):
    rows = [
        ("ex", symbol, dt.date(2026, 9, 1) + dt.timedelta(2 * k), c, c + 1, c - 1, c, 1.00005)
        for symbol, series in closes.items() for k, c in enumerate(series)
    ]
    return spark.createDataFrame(rows, DAILY)


def labels(spark, **closes):
    rows = gold.market_regime(days(spark, **closes)).orderBy("trade_date").collect()
    return {symbol: [r["regime"] for r in rows if r["symbol"] == symbol] for symbol in closes}


def test_each_label(spark):
    # Means after the second day: 100, 102.5, 97.5; a close exactly 2 % above its mean of 100 doesn't trend.
    got = labels(spark, FLAT=[100.0, 100.0], UP=[100.0, 105.0], DOWN=[100.0, 95.0], EDGE=[98.0, 102.0], ONE=[5.0])
    assert got == {"FLAT": ["ranging"], "UP": ["trending_up"], "DOWN": ["trending_down"], "EDGE": ["ranging"], "ONE": []}


def test_a_wild_week_after_a_calm_month_is_volatile(spark):
    calm = [100.0 + k % 2 * 0.1 for k in range(40)]
    got = labels(spark, WILD=[*calm, 120.0])["WILD"]
    assert got[:-1] == ["ranging"] * 39 and got[-1] == "volatile"


def test_numbers_of_the_second_day(spark):
    row = gold.market_regime(days(spark, UP=[100.0, 105.0])).first()
    change = math.log(105 / 100)
    assert row["log_return"] == round(change, 8) and row["day_volume"] == 1.0001
    # Two returns, 0 and ln 1.05: their deviation is ln 1.05 / sqrt 2. True ranges: 2, then 106 - 100.
    assert row["realized_vol_7d"] == round(change / math.sqrt(2) * math.sqrt(365), 6) and row["atr_14"] == 4.0


def test_a_first_day_is_compared_with_itself_in_the_returns(spark):
    first, second = gold.daily_returns(days(spark, A=[100.0, 0.0])).orderBy("trade_date").collect()
    assert (first["prev_close"], first["log_return"], first["true_range"]) == (100.0, 0.0, 2.0)
    assert (second["prev_close"], second["true_range"]) == (100.0, 101.0)
    unknown = days(spark, A=[1.0, 2.0, 3.0]).withColumn("day_close", F.when(F.col("day_close") != 2, F.col("day_close")))
    assert [r["prev_close"] for r in gold.daily_returns(unknown).orderBy("trade_date").collect()] == [1.0, 1.0, None]
