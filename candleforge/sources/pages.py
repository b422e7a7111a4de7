"""Landed REST pages: candle pages of the historical backfill and coin-ranking pages.

Bodies are parsed JSON-side in the JVM through ``VARIANT`` (``try_parse_json``):
error objects and truncated text give no rows, and each element is checked
on its own, so one bad element never drops its page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleforge.functions.jsonvalid import json_integer, json_string

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def is_json_number(v) -> F.Column:
    """True when a VARIANT holds a JSON number (integer, decimal or double)."""
    t = F.schema_of_variant(v)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def json_array(text: F.Column) -> F.Column:
    """The elements of a JSON array text as ``array<variant>``; NULL for anything else."""
    return F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")


def page_elements(pages: DataFrame) -> DataFrame:
    """Every element of every candle page that is a six-entry row with a numeric open time.

    Decoding costs far more than reading, so the pages are dealt out first: a table in one file would be decoded by one task.
    """
    exploded = pages.repartition("page_id").select(
        "page_id", "exchange", "request_symbol", "interval", "since_ms", "until_ms", "fetched_at",
        F.posexplode(json_array(F.col("body"))).alias("pos", "el"),
    )
    row = F.try_variant_get(F.col("el"), "$", "array<variant>")
    with_row = exploded.withColumn("row", row).filter(F.size("row") == 6)
    t = F.col("row")[0]
    vals = {
        name: F.try_variant_get(F.col("row")[i], "$", "double")
        for i, name in enumerate(["t", "open", "high", "low", "close", "volume"])
    }
    return with_row.filter(is_json_number(t)).select(
        "page_id", "exchange", "request_symbol", "interval", "since_ms", "until_ms", "fetched_at", "pos",
        F.try_variant_get(t, "$", "bigint").alias("open_time"),
        *[vals[n].alias(n) for n in ("open", "high", "low", "close", "volume")],
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON array of rows, with the reason and what an error response says."""
    body = F.try_parse_json(F.col("body"))
    rows = F.try_variant_get(body, "$", "array<variant>")
    kind = F.schema_of_variant(body)
    only_rows = F.coalesce(F.forall(rows, lambda r: F.coalesce(F.schema_of_variant(r).startswith("ARRAY"), F.lit(False))), F.lit(False))
    code, message = F.try_variant_get(body, "$.code", "variant"), F.try_variant_get(body, "$.msg", "variant")
    is_error = kind.startswith("OBJECT") & (code.isNotNull() | message.isNotNull())
    reason = F.when(body.isNull(), "invalid_json").when(is_error, "error_response").otherwise("unexpected_body")
    return pages.filter(~only_rows).select(
        "page_id", "exchange", "request_symbol", "interval", "since_ms", "until_ms", "fetched_at",
        reason.alias("reason"),
        F.when(is_error, json_integer(code)).alias("error_code"),
        F.when(is_error, json_string(message)).alias("error_msg"),
    )


def page_candles(pages: DataFrame) -> DataFrame:
    """One candle per (exchange, request_symbol, interval, open_time) within each page's range.

    When several pages hold a candle the newest fetch wins (greatest
    ``fetched_at``, then ``page_id``; within a page the first occurrence).
    """
    els = page_elements(pages).filter(
        (F.col("open_time") >= F.col("since_ms")) & (F.col("open_time") < F.col("until_ms"))
    )
    w = Window.partitionBy("exchange", "request_symbol", "interval", "open_time").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").asc()
    )
    return els.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "exchange", "request_symbol", "interval", "open_time", "open", "high", "low", "close", "volume",
        "fetched_at", "page_id",
    )


def coin_elements(pages: DataFrame) -> DataFrame:
    """Coin objects of ranking pages with their run, page and position."""
    return pages.select(
        "snapshot_date", "fetched_at", "page_no", "page_id",
        F.posexplode(json_array(F.col("body"))).alias("pos", "coin"),
    ).select(
        "snapshot_date", "fetched_at", "page_no", "page_id", "pos",
        F.try_variant_get(F.col("coin"), "$.id", "string").alias("coin_id"),
        "coin",
    )


def top_coins(pages: DataFrame, top: int = 100) -> DataFrame:
    """Per fetch run (snapshot_date, fetched_at): the first ``top`` distinct coins in page order.

    A run is bounded by its pages, so the per-run ranking window holds at most
    a few pages' worth of coins.
    """
    coins = coin_elements(pages).filter(
        F.col("coin_id").isNotNull() & (F.schema_of_variant(F.col("coin")) .startswith("OBJECT"))
    )
    order = [F.col("page_no").asc(), F.col("pos").asc(), F.col("page_id").asc()]
    first = Window.partitionBy("snapshot_date", "fetched_at", "coin_id").orderBy(*order)
    run = Window.partitionBy("snapshot_date", "fetched_at").orderBy(*order)
    kept = coins.withColumn("_first", F.row_number().over(first)).filter("_first = 1").withColumn(
        "seq", F.row_number().over(run)
    )
    return kept.filter(F.col("seq") <= top).select(
        "snapshot_date", "fetched_at", F.col("seq").cast("int").alias("seq"), "coin_id",
        F.to_json(F.col("coin")).alias("payload"), "coin",
    )
