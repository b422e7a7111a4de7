"""Shaping landed rows for bronze and silver: candles from pages, coins from ranking pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleforge.functions.timecols import interval_ms, trunc_second, utc_date_of_ms
from candleforge.operators.silver import silver_from_bronze
from candleforge.schemas import BRONZE_COLUMNS

COIN_SOURCE = "coingecko"


def lake_symbol(symbol: F.Column) -> F.Column:
    """The symbol as a path segment: every '/' becomes '-'."""
    return F.replace(symbol, F.lit("/"), F.lit("-"))


def lake_object(exchange: F.Column, symbol: F.Column, interval: F.Column, day: F.Column) -> F.Column:
    """Lake object name of one exchange / symbol / interval / date."""
    return F.concat_ws(
        "/",
        F.concat(F.lit("exchange="), exchange),
        F.concat(F.lit("symbol="), lake_symbol(symbol)),
        F.concat(F.lit("interval="), interval),
        F.concat(F.lit("date="), F.date_format(day, "yyyy-MM-dd")),
        F.lit("part.parquet"),
    )


def bronze_from_pages(candles: DataFrame, resolved: DataFrame) -> DataFrame:
    """Bronze rows of parsed page candles: resolved symbol, close time, zero quote volume and trades."""
    rows = candles.join(resolved.select("exchange", "request_symbol", "symbol"), ["exchange", "request_symbol"], "left")
    day = utc_date_of_ms(F.col("open_time"))
    symbol = F.coalesce(F.col("symbol"), F.col("request_symbol"))
    return rows.select(
        trunc_second(F.col("fetched_at")).alias("ingested_at"),
        "exchange",
        symbol.alias("symbol"),
        "interval",
        "open_time", "open", "high", "low", "close", "volume",
        (F.col("open_time") + interval_ms(F.col("interval")) - F.lit(1)).alias("close_time"),
        F.lit(0.0).alias("quote_asset_volume"),
        F.lit(0).cast("int").alias("trade_count"),
        lake_object(F.col("exchange"), symbol, F.col("interval"), day).alias("_source_file"),
        day.alias("_partition_date"),
        "request_symbol",
    )


def bronze_columns(df: DataFrame) -> DataFrame:
    """Bronze rows in table order."""
    return df.select(*BRONZE_COLUMNS)


def silver_versions(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows typed as silver, keeping ``_source_file`` for the version order."""
    return silver_from_bronze(bronze_rows, keep_source_file=True)


def coin_bronze_rows(coins: DataFrame) -> DataFrame:
    """Bronze coin rows: source tag, id, upper-cased symbol, name and the whole JSON payload."""
    c = F.col("coin")
    return coins.select(
        F.col("fetched_at").alias("ingested_at"),
        F.lit(COIN_SOURCE).alias("source"),
        "coin_id",
        F.upper(F.try_variant_get(c, "$.symbol", "string")).alias("symbol"),
        F.try_variant_get(c, "$.name", "string").alias("name"),
        "payload",
        F.col("snapshot_date").alias("_partition_date"),
    )


def coin_silver_rows(coins: DataFrame) -> DataFrame:
    """Typed coin snapshots: nullable rank, no category, the source id repeated."""
    c = F.col("coin")
    return coins.select(
        F.lit(COIN_SOURCE).alias("source"),
        "coin_id",
        F.upper(F.try_variant_get(c, "$.symbol", "string")).alias("symbol"),
        F.try_variant_get(c, "$.name", "string").alias("name"),
        F.try_variant_get(c, "$.market_cap_rank", "int").alias("market_cap_rank"),
        F.lit(None).cast("string").alias("category"),
        F.col("coin_id").alias("coingecko_id"),
        "snapshot_date",
        F.col("fetched_at").alias("ingested_at"),
    )
