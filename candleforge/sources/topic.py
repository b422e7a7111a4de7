"""Tick-topic records (message-bus schema: key, value, topic, partition, offset, timestamp)
-> typed ticks and dead letters.  Works on batch and streaming DataFrames alike.

A record is a valid tick when its value is UTF-8 JSON holding all 14 tick
keys with their JSON types: strings for exchange / symbol / interval,
integral numbers for open_time / close_time / trade_count / ts, non-null
numbers for prices and volumes, a boolean ``is_closed``.  Anything else is a
dead letter: ``decode_error`` (NULL, not UTF-8, not JSON) or
``schema_validation_error``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleforge.functions.jsonvalid import (
    decoded_text, field, iso_utc_now, json_boolean, json_double, json_integer, json_string, raw_base64,
)
from candleforge.functions.rows import select_where
from candleforge.functions.timecols import ms_to_ts, utc_date_of_ms
from candleforge.schemas import TICK_COLUMNS

POSITION = ["partition", "offset"]
TICK_ORDER = ["ts", "timestamp", "partition", "offset"]


def classify_records(records: DataFrame) -> DataFrame:
    v = F.try_parse_json(decoded_text(F.col("value")))
    r = records.withColumn("_v", v)
    jv = F.col("_v")
    typed = {
        "exchange": json_string(field(jv, "$.exchange")),
        "symbol": json_string(field(jv, "$.symbol")),
        "interval": json_string(field(jv, "$.interval")),
        "open_time": json_integer(field(jv, "$.open_time")),
        "close_time": json_integer(field(jv, "$.close_time")),
        **{c: json_double(field(jv, f"$.{c}")) for c in ("open", "high", "low", "close", "volume", "quote_volume")},
        "trade_count": json_integer(field(jv, "$.trade_count"), as_type="int"),
        "is_closed": json_boolean(field(jv, "$.is_closed")),
        "ts": json_integer(field(jv, "$.ts")),
    }
    r = r.withColumns(typed)
    valid = F.lit(True)
    for c in typed:
        valid = valid & F.col(c).isNotNull()
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in typed])
    outcome = (
        F.when(jv.isNull(), F.lit("decode_error"))
        .when(valid, F.lit("tick"))
        .otherwise(F.lit("schema_validation_error"))
    )
    error = (
        F.when(F.col("value").isNull(), F.lit("record has no value"))
        .when(decoded_text(F.col("value")).isNull(), F.lit("value is not valid UTF-8"))
        .when(jv.isNull(), F.lit("value is not valid JSON"))
        .otherwise(F.concat(F.lit("tick failed validation: missing or mistyped "), missing))
    )
    return r.withColumns({"outcome": outcome, "error": error})


def decode_ticks(records: DataFrame) -> DataFrame:
    """Valid ticks with their position and record timestamp (copies not removed)."""
    return select_where(classify_records(records), F.col("outcome") == "tick",
                        ["partition", "offset", "timestamp", *TICK_COLUMNS])


def tick_dead_letters(records: DataFrame) -> DataFrame:
    return select_where(classify_records(records), F.col("outcome") != "tick", [
        "partition", "offset",
        F.col("outcome").alias("reason"),
        "error",
        raw_base64(F.col("value")).alias("raw_b64"),
        "topic",
        iso_utc_now().alias("ts_utc"),
        F.col("timestamp").alias("seen_at"),
    ])


def failed_flush_letters(records: DataFrame, error: str) -> DataFrame:
    """Dead letters of the closed candles among ``records``, with each record's exact bytes, when no sink took them."""
    return select_where(classify_records(records), (F.col("outcome") == "tick") & F.col("is_closed"), [
        "partition", "offset",
        F.lit("flush_failed_exhausted").alias("reason"),
        F.lit(error).alias("error"),
        raw_base64(F.col("value")).alias("raw_b64"),
        "topic",
        iso_utc_now().alias("ts_utc"),
        F.col("timestamp").alias("seen_at"),
    ])


def letters_as_records(letters: DataFrame) -> DataFrame:
    """Dead letters as the topic's records again."""
    return letters.select("partition", "offset", "topic", F.col("seen_at").alias("timestamp"), F.unbase64("raw_b64").alias("value"))


def closed_candles(ticks: DataFrame) -> DataFrame:
    """Closed ticks shaped as bronze rows (epoch-ms times, no source file)."""
    return ticks.filter(F.col("is_closed")).select(
        "partition", "offset", "exchange", "symbol", "interval", "open_time", "close_time",
        "open", "high", "low", "close", "volume",
        F.col("quote_volume").alias("quote_asset_volume"),
        "trade_count",
        F.lit("").alias("_source_file"),
        utc_date_of_ms(F.col("open_time")).alias("_partition_date"),
        F.col("timestamp").alias("record_ts"),
    )


def live_rows(ticks: DataFrame) -> DataFrame:
    """Ticks typed for the live table, keeping the columns that order versions of a candle."""
    return ticks.select(
        "exchange", "symbol", "interval",
        ms_to_ts(F.col("open_time")).alias("open_time"),
        ms_to_ts(F.col("close_time")).alias("close_time"),
        "open", "high", "low", "close", "volume", "quote_volume", "trade_count", "is_closed",
        "ts", F.col("timestamp").alias("record_ts"), "partition", "offset",
        utc_date_of_ms(F.col("open_time")).alias("_partition_date"),
    )
