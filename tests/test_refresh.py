"""Partial refresh of stored daily tables, price gaps between exchanges, and feed lag. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candleforge import schemas
from candleforge.operators import analysis, quality
from candleforge.plans import refresh
from candleforge.sources.builds import Builds
from candleforge.sources.tables import read_table

EARLY, LATE = dt.datetime(2026, 11, 29), dt.datetime(2026, 11, 30, 5)


def candle(day, minute, close, ingested, symbol="A/B", exchange="ex", interval="1m"):
    start = dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    ms = int(start.timestamp() * 1000)
    return (ingested, exchange, symbol, interval, ms, close, close, close, close, 1.0, ms + 59_999, 0.0, 0, "", start.date())


def test_only_market_days_with_other_figures_are_listed(spark, scratch):
    old = [candle(day, 0, 10.0 + day, EARLY) for day in range(1, 6)] + [candle(1, 0, 7.0, EARLY, "C/D")]
    late = [candle(3, 1, 20.0, LATE), candle(1, 0, 7.0, LATE, "C/D"), candle(9, 0, 1.0, LATE, "NEW/X"), candle(2, 0, None, LATE, None)]
    bronze = spark.createDataFrame(old + late, schemas.BRONZE_KLINES)
    builds = Builds(spark, scratch)
    refresh.build_daily(builds, bronze.where(F.col("ingested_at") == F.lit(EARLY)))
    changes = {(r["symbol"], r["trade_date"].day): r["change"] for r in refresh.refresh_daily(builds, bronze, refresh.LAST_RUN).collect()}
    # The late candle changes its own day's close and, through the windows, the days after it.
    assert changes == {("A/B", 3): "changed", ("A/B", 4): "changed", ("A/B", 5): "changed", ("NEW/X", 9): "new"}
    assert refresh.refresh_daily(builds, bronze, "2026-12-30 00:00:00").count() == 0


@pytest.mark.parametrize("name", ["sf0.001"])
def test_a_refresh_equals_a_full_rebuild(spark, scratch, data_root, name):
    bronze = read_table(spark, os.path.join(data_root, name), "bronze_klines")
    parts, whole = Builds(spark, scratch + "/parts"), Builds(spark, scratch + "/whole")
    refresh.build_daily(parts, bronze.where("ingested_at <= '2026-11-30 00:00:00'"))
    refresh.refresh_daily(parts, bronze, refresh.LAST_RUN)
    refresh.build_daily(whole, bronze)
    assert refresh.changed_days(refresh._figures(parts.tables()), refresh._figures(whole.tables())).count() == 0
    assert parts.tables()["daily_candles"].count() == whole.tables()["daily_candles"].count() > 0


def test_exchange_spread(spark):
    def priced(exchange, interval, closes_at, close, opens_at=0):
        at = lambda minute: dt.datetime(2026, 9, 2, 10, minute, 59)
        return (exchange, "A/B", interval, at(opens_at), at(closes_at), close)

    rows = [priced("x", "1m", 5, 9.0), priced("x", "5m", 59, 10.0), priced("x", "1h", 59, 11.0), priced("b", "1m", 3, 12.5), priced("a", "1m", 3, 12.5), priced("c", "7m", 9, 1.0), priced("d", "1m", 9, 0.0)]
    stg = spark.createDataFrame(rows, "exchange string, symbol string, interval string, open_time timestamp, close_time timestamp, close double")
    found = analysis.exchange_spread(stg).collect()
    # Of candles that close and open together, the first interval label counts: 1h before 5m.
    assert [tuple(r)[2:] for r in found] == [(3, "x", 11.0, "a", 12.5, 1.5 / 11 * 100)]
    assert analysis.exchange_spread(stg.where("exchange = 'x'")).count() == 0


def test_feed_lag(spark):
    start = 1_795_000_200_000
    lags = [*range(1, 100), 400_000]
    rows = [("ex", f"S{k % 3}", "1m", start + 1000, dt.datetime.fromtimestamp((start + 1000) / 1000, dt.timezone.utc), lag) for k, lag in enumerate(lags)]
    ticks = spark.createDataFrame([(e, s, i, ms - lag, at) for e, s, i, ms, at, lag in rows], "exchange string, symbol string, interval string, ts long, timestamp timestamp")
    row = quality.feed_lag(ticks).first()
    assert tuple(row)[2:] == (100, 3, 50, 99, 400_000, 1)
    assert row["window_start"].timestamp() * 1000 == start // 300_000 * 300_000
