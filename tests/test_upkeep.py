"""Compaction, quarantine and trade loading, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candleforge import schemas
from candleforge.operators import silver
from candleforge.plans import upkeep
from candleforge.sources import lake

EARLY, LATE = dt.datetime(2026, 11, 29), dt.datetime(2026, 11, 30)


def candle(day, ingested, volume=1.0, symbol="A/B", prices=(2.0, 3.0, 1.0, 2.0)):
    ms = int(dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (ingested, "ex", symbol, "1m", ms, *prices, volume, ms + 59_999, 0.0, 0, "", dt.date(2026, 9, day))


@pytest.fixture
def compaction(spark, scratch):
    rows = [candle(1, EARLY), candle(1, EARLY), candle(1, LATE, 5.0), candle(1, EARLY, None, None), candle(2, EARLY, 7.0), candle(3, EARLY, None)]
    landed = silver.silver_from_bronze(spark.createDataFrame(rows, schemas.BRONZE_KLINES), keep_source_file=True)
    lake.create_table(landed, f"{scratch}/table", ["_partition_date"])
    return upkeep.SilverCompaction(spark, f"{scratch}/table", f"{scratch}/journal")


def by_day(report):
    return {r[0].day: tuple(r[1:]) for r in report.collect()}


def test_compaction_keeps_the_newest_versions(compaction):
    untouched = {r[0] for r in compaction.rows().where("day(_partition_date) > 1").select(F.input_file_name()).collect()}
    assert by_day(compaction.run()) == {1: (4, 2, 1, 1, 5.0), 2: (1, 1, 0, 0, 7.0), 3: (1, 1, 0, 0, None)}
    assert untouched == {r[0] for r in compaction.rows().where("day(_partition_date) > 1").select(F.input_file_name()).collect()}
    assert by_day(compaction.run()) == {1: (2, 2, 0, 0, 5.0), 2: (1, 1, 0, 0, 7.0), 3: (1, 1, 0, 0, None)}


def test_a_compaction_that_stops_in_its_swap_is_finished_by_the_next(spark, compaction, monkeypatch):
    def stops(rows, path, columns):
        """Empties the day, as a swap does before it moves the new files in, and ends."""
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/_partition_date=2026-09-01")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(lake, "overwrite_partitions", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            compaction.run()
    assert compaction.rows().count() == 2
    assert by_day(compaction.run()) == {1: (2, 2, 0, 0, 5.0), 2: (1, 1, 0, 0, 7.0), 3: (1, 1, 0, 0, None)}


def test_each_candle_is_trusted_or_quarantined(spark, scratch):
    cases = {
        "OK/X": ((1.0, 2.0, 1.0, 2.0), []),
        "NULL/X": ((None, 2.0, None, 2.0), []),
        "LOW/X": ((None, 1.0, 2.0, None), ["ohlc"]),
        "OUT/X": ((3.0, 2.0, None, 1.0), ["ohlc"]),
        "ok/x": ((1.0, 2.0, 1.0, 0.5), ["ohlc", "market"]),
        None: ((1.0, 1.0, 1.0, 1.0), ["market"]),
    }
    bronze = spark.createDataFrame([candle(1, EARLY, 1.0, s, prices) for s, (prices, _) in cases.items()], schemas.BRONZE_KLINES)
    markets = spark.createDataFrame([(s, "", "ex", "", "", False) for s in ("OK/X", "OK/X", "NULL/X", "LOW/X", "OUT/X")], schemas.MARKETS)
    trusted, quarantined = upkeep.store_judged(silver.stg_klines(bronze), markets, f"{scratch}/judged")
    assert {r.symbol for r in trusted.collect()} == {"OK/X", "NULL/X"} and trusted.columns == schemas.SILVER_COLUMNS
    assert {r.symbol: r.broken for r in quarantined.collect()} == {s: broken for s, (_, broken) in cases.items() if broken}
