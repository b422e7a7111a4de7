"""Dashboard feeds, bronze rows and the coin dimension, with results worked out by hand. The rows are made up."""

from pyspark.sql import functions as F

from candleforge.operators import bronze, gold, serving
from candleforge.sources import lake


def table(spark, columns, *rows):
    """Rows of SQL literals."""
    return spark.sql(f"select * from values {', '.join(f'({row})' for row in rows)} as t({columns})")


def text_rows(df, *columns):
    return [tuple(r) for r in df.select(*[F.col(c).cast("string") for c in columns]).collect()]


def test_live_prices_show_the_newest_candle_of_the_most_recent_series(spark):
    latest = table(
        spark, "exchange, symbol, interval, open_time, close, high, low, volume, is_closed",
        "'x', 'A/B', '1m', timestamp'2026-12-01 00:01:00', 2.0D, 3.0D, 1.0D, 9.0D, false",
        "'x', 'A/B', '1m', timestamp'2026-12-01 00:00:00', 7.0D, 8.0D, 6.0D, 5.0D, true",
        "'x', 'A/B', '5m', timestamp'2026-12-01 00:00:00', 4.0D, 4.0D, 4.0D, 4.0D, true",
        "'w', 'C/D', '1m', timestamp'2026-12-01 00:01:00', null, 1.0D, 1.0D, 1.0D, true",
        "'w', 'E/F', '1m', timestamp'2026-11-30 23:59:00', 1.0D, 1.0D, 1.0D, 1.0D, true",
    )
    got = text_rows(serving.live_price_feed(latest, 3), "exchange", "symbol", "interval", "close", "high", "volume", "is_closed")
    assert got == [
        ("w", "C/D", "1m", None, "1.0", "1.0", "true"),
        ("x", "A/B", "1m", "2.0", "3.0", "9.0", "false"),
        ("x", "A/B", "5m", "4.0", "4.0", "4.0", "true"),
    ]


def test_the_signal_feed_breaks_ties_by_market_and_type(spark):
    at = "timestamp'2026-12-01 00:00:00'"
    signals = table(
        spark, "detected_at, exchange, symbol, interval, open_time, signal_type, description, value, threshold",
        f"{at}, 'x', 'A/B', '1m', {at}, 'volume_spike', 'v', 3.0D, 2.5D",
        f"{at}, 'x', 'A/B', '1m', {at}, 'large_candle', 'l', 4.0D, 3.0D",
        f"{at} + interval 1 second, 'z', 'A/B', '1m', {at}, 'volume_spike', 'n', 5.0D, 2.5D",
        f"{at} - interval 1 second, 'a', 'A/B', '1m', {at}, 'volume_spike', 'o', 6.0D, 2.5D",
    )
    assert text_rows(serving.signal_feed(signals, 3), "description", "value") == [("n", "5.0"), ("l", "4.0"), ("v", "3.0")]


def test_a_coin_keeps_its_last_known_rank_and_newest_name(spark):
    snapshots = table(
        spark, "coin_id, symbol, name, market_cap_rank, category, snapshot_date",
        "'kora', 'KOR', 'Kora', 7, null, date'2026-12-01'",
        "'kora', 'KORA', 'Kora 2', null, null, date'2026-12-03'",
        "'kora', 'KOR', 'kora', 5, null, date'2026-12-02'",
        "'mint', 'MNT', 'Mint', null, null, date'2026-12-01'",
    )
    got = text_rows(gold.dim_coin(snapshots), "coin_id", "symbol", "name", "market_cap_rank", "category", "updated_at")
    assert sorted(got) == [("kora", "KORA", "Kora 2", "5", None, "2026-12-03"), ("mint", "MNT", "Mint", None, None, "2026-12-01")]


def test_coin_rows_keep_names_and_the_whole_payload(spark):
    coins = table(spark, "payload, coin_id", """'{"id": "kora", "symbol": "kor", "name": " Köra ", "market_cap_rank": null, "more": [1]}', 'kora'""")
    coins = coins.selectExpr("*", "parse_json(payload) as coin", "date'2026-12-01' as snapshot_date", "timestamp'2026-12-01 03:00:00' as fetched_at")
    raw = bronze.coin_bronze_rows(coins)
    assert text_rows(raw, "source", "coin_id", "symbol", "name", "_partition_date") == [("coingecko", "kora", "KOR", " Köra ", "2026-12-01")]
    assert raw.first()["payload"] == coins.first()["payload"]
    typed = text_rows(bronze.coin_silver_rows(coins), "symbol", "name", "market_cap_rank", "category", "coingecko_id", "ingested_at")
    assert typed == [("KOR", " Köra ", None, None, "kora", "2026-12-01 03:00:00")]


def test_bronze_rows_of_pages_close_with_their_interval_and_repeats_stay(spark, scratch):
    day = 1_796_083_200_000  # 2026-12-01 00:00:00 UTC
    row = "timestamp'2026-12-02 01:02:03.9', 'x', '{}', '{}', {}L, 1.0D, 2.0D, 0.5D, 1.5D, 9.0D"
    candles = table(
        spark, "fetched_at, exchange, request_symbol, interval, open_time, open, high, low, close, volume",
        row.format("AB", "5m", day), row.format("A/B", "12h", day - 1), row.format("odd", "7m", day),
    )
    resolved = table(spark, "exchange, request_symbol, symbol", "'x', 'AB', 'A/B'", "'x', 'A/B', 'A/B'")
    rows = bronze.bronze_from_pages(candles, resolved)
    got = text_rows(rows, "request_symbol", "symbol", "close_time", "quote_asset_volume", "trade_count", "_partition_date", "ingested_at")
    assert sorted(got) == [
        ("A/B", "A/B", str(day - 1 + 43_200_000 - 1), "0.0", "0", "2026-11-30", "2026-12-02 01:02:03"),
        ("AB", "A/B", str(day + 300_000 - 1), "0.0", "0", "2026-12-01", "2026-12-02 01:02:03"),
        ("odd", "odd", str(day + 60_000 - 1), "0.0", "0", "2026-12-01", "2026-12-02 01:02:03"),
    ]
    for _ in range(2):
        lake.append_table(bronze.bronze_columns(rows), scratch + "/bronze")
    assert [r["count"] for r in spark.read.parquet(scratch + "/bronze").groupBy("close_time").count().collect()] == [2, 2, 2]
