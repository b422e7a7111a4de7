"""Bronze -> silver typing and the silver staging model.

* ``silver_from_bronze``: epoch milliseconds become UTC timestamps in whole
  seconds, ``quote_asset_volume`` becomes ``quote_volume`` and the partition
  date is the UTC open date.  No dedup.
* ``stg_klines``: one row per candle key (exchange, symbol, interval,
  open_time), the newest landed version winning.  Every downstream model
  reads this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleforge.functions.timecols import ms_to_ts, utc_date_of_ms
from candleforge.operators.dedup import latest_version
from candleforge.schemas import SILVER_COLUMNS

CANDLE_KEY = ["exchange", "symbol", "interval", "open_time"]
SERIES = ["exchange", "symbol"]

# Version order of silver rows after the landing time and source file: the
# remaining value columns make the pick independent of row order.
VALUE_ORDER = ["trade_count", "volume", "close", "high", "low", "open", "quote_volume", "close_time", "_partition_date"]


def silver_from_bronze(bronze: DataFrame, keep_source_file: bool = False) -> DataFrame:
    cols = [
        "exchange", "symbol", "interval",
        ms_to_ts(F.col("open_time")).alias("open_time"),
        ms_to_ts(F.col("close_time")).alias("close_time"),
        "open", "high", "low", "close", "volume",
        F.col("quote_asset_volume").alias("quote_volume"),
        "trade_count", "ingested_at",
        utc_date_of_ms(F.col("open_time")).alias("_partition_date"),
    ]
    if keep_source_file:
        cols.append("_source_file")
    return bronze.select(*cols)


def version_order(*leading: str) -> list[str]:
    """Greatest ``ingested_at`` first, then any ``leading`` tie-breakers, then the source file and values."""
    return ["ingested_at", *leading, "_source_file", *VALUE_ORDER]


def dedup_silver(rows: DataFrame, *leading: str) -> DataFrame:
    """Latest version per candle key of silver-typed rows carrying ``_source_file``."""
    return latest_version(rows, CANDLE_KEY, version_order(*leading)).select(*SILVER_COLUMNS)


def stg_klines(bronze: DataFrame) -> DataFrame:
    return dedup_silver(silver_from_bronze(bronze, keep_source_file=True))


def latest_version_with_source(versions: DataFrame) -> DataFrame:
    """Latest version per candle key of silver-typed rows, keeping ``_source_file``."""
    return latest_version(versions, CANDLE_KEY, version_order())


def latest_version_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return latest_version(df, keys, order)
