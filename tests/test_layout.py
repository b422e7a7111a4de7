"""How jobs spread their work and lay out what they store. All rows are made up for the tests."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from candleforge.plans import ingest
from candleforge.schemas import BRONZE_KLINES, KLINE_PAGES, MARKETS
from candleforge.sources import lake, pages

DAY_MS = 86_400_000
FETCHED = dt.datetime(2026, 9, 1)


def page_rows(days):
    """One page per day with a candle at each of its first 40 minutes."""
    return [
        (day, "corvex", "KORAUSDT", "1m", day * DAY_MS, (day + 1) * DAY_MS, FETCHED, json.dumps([[day * DAY_MS + m * 60_000, 1, 2, 1, 2, day] for m in range(40)]))
        for day in days
    ]


def test_a_staged_copy_has_no_partition_folders(spark, scratch, monkeypatch):
    seen, remove = [], lake.remove_folder
    monkeypatch.setattr(lake, "remove_folder", lambda s, path: (seen.extend(os.listdir(path)), remove(s, path)))
    rows = spark.range(30).select("id", (F.col("id") % 10).cast("string").alias("part"))
    lake.replace_staged(rows, scratch + "/table", ["part"], scratch + "/staging")
    assert seen and not [name for name in seen if name.startswith("part=")]
    stored = spark.read.schema(rows.schema).parquet(scratch + "/table")
    assert sorted(map(tuple, stored.collect())) == [(n, str(n % 10)) for n in range(30)]


def test_pages_in_one_file_are_decoded_by_several_tasks(spark, scratch):
    spark.createDataFrame(page_rows(range(20)), KLINE_PAGES).coalesce(1).write.parquet(scratch + "/pages")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = pages.page_elements(spark.read.parquet(scratch + "/pages")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) > 1 and sum(r["count"] for r in found) == 800


def landed(spark, folder, days):
    spark.createDataFrame(page_rows(days), KLINE_PAGES).write.parquet(f"{folder}/kline_pages.parquet")
    spark.createDataFrame([("KORA/USDT", "KORAUSDT", "corvex", "KORA", "USDT", True)], MARKETS).write.parquet(f"{folder}/markets.parquet")
    old = [
        (FETCHED - dt.timedelta(days=1), "corvex", symbol, "1m", day * DAY_MS + m * 60_000, 1.0, 2.0, 1.0, 2.0, 0.5, day * DAY_MS + m * 60_000 + 59_999, 9.0, 3, "f", dt.date(1970, 1, 1) + dt.timedelta(days=day))
        for day in days for m in range(50) for symbol in ("KORA/USDT", "OLD/USDT")
    ]
    spark.createDataFrame(old, BRONZE_KLINES).write.parquet(f"{folder}/bronze_klines.parquet")


def test_a_backfill_returns_the_loaded_candles_without_decoding_again(spark, scratch):
    landed(spark, scratch, range(20_000, 20_004))
    out = ingest.backfill(spark, scratch, scratch + "/work")["silver"]
    assert not [f for f in out.inputFiles() if "kline_pages" in f]
    rows = out.collect()
    assert len(rows) == 160 and {(r["symbol"], r["ingested_at"], r["trade_count"]) for r in rows} == {("KORA/USDT", FETCHED, 0)}


def test_a_day_of_bronze_or_silver_is_one_file_however_many_tasks_made_its_rows(spark, scratch):
    landed(spark, scratch, range(20_000, 20_004))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.backfill(spark, scratch, scratch + "/work")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for table in ("bronze", "silver"):
        days = [path for path in os.scandir(f"{scratch}/work/{table}") if path.is_dir()]
        assert [len([f for f in os.listdir(day) if f.endswith(".parquet")]) for day in days] == [1, 1, 1, 1]


def test_only_a_lake_that_has_rows_is_staged(spark, scratch):
    schema = "exchange string, symbol string, interval string, open_time long, request_symbol string, _partition_date date"
    rows = spark.createDataFrame([("corvex", "A/B", "1m", t, "AB", dt.date(2026, 9, 2)) for t in range(5)], schema)
    lake.lake_merge(rows, scratch + "/lake", scratch + "/staging")
    assert not os.path.exists(scratch + "/staging")
    lake.lake_merge(rows, scratch + "/lake", scratch + "/staging")
    assert os.path.exists(scratch + "/staging") and spark.read.parquet(scratch + "/lake").count() == 5
