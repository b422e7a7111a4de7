"""Ingestion jobs: REST candle pages and coin-ranking pages into bronze, silver and the lake."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleforge import schemas
from candleforge.functions.timecols import as_epoch_seconds
from candleforge.operators import bronze as shape
from candleforge.operators import gold, quality, silver
from candleforge.operators.markets import resolve_symbols
from candleforge.plans import marts
from candleforge.session import new_work_dir
from candleforge.sources import lake, pages
from candleforge.sources.builds import Builds
from candleforge.sources.tables import read_table

SILVER_STORED = T.StructType(list(schemas.SILVER_KLINES.fields) + [T.StructField("_source_file", T.StringType()), T.StructField("_origin", T.IntegerType())])
#: Where a stored version came from: on equal ingest times a landed version ranks above one from a page.
LANDED, FROM_PAGE = 1, 0


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "kline_pages")


def _page_candles(spark, data_dir, since_ms=None, until_ms=None) -> DataFrame:
    out = pages.page_candles(_pages(spark, data_dir))
    if since_ms is not None:
        out = out.filter(F.col("open_time") >= F.lit(since_ms))
    if until_ms is not None:
        out = out.filter(F.col("open_time") < F.lit(until_ms))
    return out


def page_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_candles(spark, data_dir)


def market_symbol_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_symbols(_pages(spark, data_dir), read_table(spark, data_dir, "markets"))


def _bronze_from_pages(spark, data_dir, since_ms=None, until_ms=None) -> DataFrame:
    resolved = resolve_symbols(_pages(spark, data_dir), read_table(spark, data_dir, "markets"))
    return shape.bronze_from_pages(_page_candles(spark, data_dir, since_ms, until_ms), resolved)


def bronze_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_from_pages(spark, data_dir)


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page candles to a fresh lake folder and read them back with their partition values."""
    root = new_work_dir(spark, "lake")
    rows = _bronze_from_pages(spark, data_dir)
    lake.lake_write(rows, root)
    written = lake.read_lake(spark, root, lake.lake_schema(T.StructType([f for f in rows.schema.fields])))
    return written.select(
        "part_exchange", "part_symbol", "part_interval", "part_date",
        "open_time", "open", "high", "low", "close", "volume", "request_symbol",
    )


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the landed bronze table to a fresh table, append the page rows, read the table back."""
    root = new_work_dir(spark, "bronze")
    existing = read_table(spark, data_dir, "bronze_klines")
    lake.append_table(shape.bronze_columns(existing), root)
    lake.append_table(shape.bronze_columns(_bronze_from_pages(spark, data_dir)), root)
    return spark.read.schema(schemas.BRONZE_KLINES).parquet(root).drop("_source_file")


def _store_silver(spark, bronze_rows: DataFrame, path: str) -> None:
    """Write the deduplicated silver of ``bronze_rows`` (with its source file) as a new table."""
    versions = shape.silver_versions(bronze_rows)
    stg = silver.latest_version_with_source(versions).withColumn("_origin", F.lit(LANDED))
    lake.create_table(stg.select(*SILVER_STORED.names).hint("rebalance", "_partition_date"), path, ["_partition_date"])


def upsert_silver(spark: SparkSession, silver_path: str, updates: DataFrame, staging_root: str, origin: int = FROM_PAGE) -> None:
    """Merge silver-typed versions (with ``_source_file``) into stored silver on the candle key."""
    lake.merge_partitions(
        spark, silver_path, SILVER_STORED, updates.withColumn("_origin", F.lit(origin)), silver.CANDLE_KEY,
        silver.version_order("_origin"), "_partition_date", staging_root,
    )


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(SILVER_STORED).parquet(silver_path).select(*schemas.SILVER_COLUMNS)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver of the landed bronze, merge the page versions into it, return the whole silver."""
    root = new_work_dir(spark, "silver-upsert")
    path = root + "/silver"
    _store_silver(spark, read_table(spark, data_dir, "bronze_klines"), path)
    updates = shape.silver_versions(_bronze_from_pages(spark, data_dir))
    upsert_silver(spark, path, updates, root)
    return read_silver(spark, path)


def backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    since_ms: int | None = None,
    until_ms: int | None = None,
    silver_path: str | None = None,
) -> dict[str, DataFrame]:
    """Load landed candle pages for ``[since_ms, until_ms)`` into the lake, bronze and silver.

    Steps: parse pages (unparseable pages are reported, not loaded), resolve
    symbols, shape bronze rows stamped with their fetch time, merge them into
    the touched lake days, append bronze, upsert silver on the candle key.  Every
    market is processed in the same job, so a bad page or unknown symbol only
    affects its own rows.  Returns the failed pages and the silver rows of the
    loaded keys.
    """
    rows = _bronze_from_pages(spark, data_dir, since_ms, until_ms).cache()
    lake.lake_merge(rows, work_dir + "/lake", work_dir + "/_staging")
    lake.append_table(shape.bronze_columns(rows).hint("rebalance", "_partition_date"), work_dir + "/bronze", ["_partition_date"])
    if silver_path is None:
        silver_path = work_dir + "/silver"
        _store_silver(spark, read_table(spark, data_dir, "bronze_klines"), silver_path)
    upsert_silver(spark, silver_path, shape.silver_versions(rows), work_dir)
    # The keys are stored, as the returned rows are computed after this job has let go of the parsed pages.
    keys_path = f"{work_dir}/loaded_keys-{uuid.uuid4().hex[:12]}"
    shape.silver_versions(rows).select(*silver.CANDLE_KEY).write.parquet(keys_path)
    loaded_keys = spark.read.schema(T.StructType([schemas.SILVER_KLINES[c] for c in silver.CANDLE_KEY])).parquet(keys_path)
    stored = read_silver(spark, silver_path).alias("s")
    merged = stored.join(
        loaded_keys.alias("k"),
        [F.col(f"s.{c}").eqNullSafe(F.col(f"k.{c}")) for c in silver.CANDLE_KEY],
        "left_semi",
    )
    rows.unpersist()
    pages.failed_pages(_pages(spark, data_dir)).write.mode("overwrite").parquet(work_dir + "/failed_pages")
    failed = spark.read.parquet(work_dir + "/failed_pages")
    return {"failed_pages": failed, "silver": merged, "silver_path": silver_path}


def backfill_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed pages that no candle could be loaded from, and why."""
    return pages.failed_pages(_pages(spark, data_dir))


def backfill_load(spark: SparkSession, data_dir: str, since_ms: int | None = None, until_ms: int | None = None) -> DataFrame:
    out = backfill(spark, data_dir, new_work_dir(spark, "backfill"), since_ms, until_ms)
    return out["silver"]


def store_gold(stg: DataFrame, coins: DataFrame, folder: str, stop_on_test_failure: bool = False) -> dict[str, DataFrame]:
    """Build ``fact_candles``, ``mart_volatility``, ``dim_coin`` and the ``test_report`` anew in ``folder``.

    The tests (accepted values, then not-null) run last; after the first failure
    no other test runs, and with ``stop_on_test_failure`` the job raises and the
    models of the last build stay in place. ``gold_models`` reads them in any session.
    """
    models: dict[str, DataFrame] = {}
    builds = Builds(stg.sparkSession, folder)
    build = builds.start()

    def store(name: str, model: DataFrame) -> None:
        model.write.parquet(f"{build}/{name}")
        models[name] = stg.sparkSession.read.schema(model.schema).parquet(f"{build}/{name}")

    store("fact_candles", gold.fact_candles(stg))
    store("mart_volatility", marts.mart_from_stg(stg))
    store("dim_coin", gold.dim_coin(coins))
    checks = [
        quality.Check("accepted_values", lambda: quality.accepted_values(stg, models["fact_candles"])),
        quality.Check("not_null", lambda: quality.not_null_checks({"stg_klines": stg, **models}).filter(F.col("null_rows") > 0)),
    ]
    store("test_report", quality.quality_gate(stg.sparkSession, checks, raise_on_failure=stop_on_test_failure))
    builds.publish(build, list(models))
    return models


def gold_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The gold models of the newest build in ``folder``, by name."""
    return Builds(spark, folder).tables()


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    since_ms: int | None = None,
    until_ms: int | None = None,
    stop_on_test_failure: bool = False,
    gold_dir: str | None = None,
) -> DataFrame:
    """Daily job: incremental backfill of ``[since_ms, until_ms)``, then rebuild, store and test the gold models.

    ``gold_dir`` is where the models have their lasting place, by default a new folder. Returns the stored candle fact.
    """
    work = new_work_dir(spark, "daily")
    out = backfill(spark, data_dir, work, since_ms, until_ms)
    stg = read_silver(spark, out["silver_path"])
    return store_gold(stg, coin_snapshots(spark, data_dir), gold_dir or work + "/gold", stop_on_test_failure)["fact_candles"]


# -- coins --------------------------------------------------------------------

def top_coins(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    return pages.top_coins(read_table(spark, data_dir, "coin_pages"), top).drop("coin")


def coin_bronze_rows(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    return shape.coin_bronze_rows(pages.top_coins(read_table(spark, data_dir, "coin_pages"), top))


def coin_snapshots(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Typed daily coin snapshots: per (coin, date) the row of the newest fetch run."""
    coins = pages.top_coins(read_table(spark, data_dir, "coin_pages"), top)
    rows = shape.coin_silver_rows(coins)
    return silver.latest_version_rows(rows, ["coin_id", "snapshot_date"], ["ingested_at"])


def coin_metadata_load(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Write bronze and silver coin tables (partitioned by source and snapshot date), read silver back deduplicated."""
    root = new_work_dir(spark, "coins")
    coins = pages.top_coins(read_table(spark, data_dir, "coin_pages"), top).cache()
    lake.append_table(shape.coin_bronze_rows(coins).withColumn("source_part", F.col("source")), root + "/bronze", ["source_part", "_partition_date"])
    lake.append_table(shape.coin_silver_rows(coins).withColumn("snapshot_part", F.col("snapshot_date")), root + "/silver", ["source", "snapshot_part"])
    coins.unpersist()
    stored = spark.read.parquet(root + "/silver").drop("snapshot_part")
    cols = ["source", "coin_id", "symbol", "name", "market_cap_rank", "category", "coingecko_id", "snapshot_date", "ingested_at"]
    return silver.latest_version_rows(stored.select(*cols), ["coin_id", "snapshot_date"], ["ingested_at"])


def dim_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_coin(coin_snapshots(spark, data_dir))
