"""Dedup and merge laws, lake round trips and the quality gate."""

import os

import pytest
from pyspark.sql import functions as F

from candleforge import schemas
from candleforge.operators import quality, silver
from candleforge.plans import ingest
from candleforge.sources import lake
from candleforge.sources.tables import read_table


@pytest.fixture(scope="module")
def bronze(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "bronze_klines")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stg_is_idempotent_and_order_free(spark, bronze):
    once = silver.stg_klines(bronze)
    shuffled = silver.stg_klines(bronze.repartition(7).orderBy(F.rand(5)))
    assert same(once, shuffled)
    doubled = silver.stg_klines(bronze.unionByName(bronze))
    assert same(once, doubled)
    keys = once.groupBy(*silver.CANDLE_KEY).count().filter("count > 1").count()
    assert keys == 0


def test_silver_merge_is_idempotent_and_split_free(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    updates = ingest.shape.silver_versions(ingest._bronze_from_pages(spark, d)).cache()
    path = scratch + "/silver"
    ingest._store_silver(spark, read_table(spark, d, "bronze_klines"), path)
    ingest.upsert_silver(spark, path, updates, scratch)
    first = ingest.read_silver(spark, path).cache()
    first.count()
    ingest.upsert_silver(spark, path, updates, scratch)
    assert same(first, ingest.read_silver(spark, path))
    path2 = scratch + "/silver2"
    ingest._store_silver(spark, read_table(spark, d, "bronze_klines"), path2)
    a, b = updates.randomSplit([0.5, 0.5], seed=3)
    ingest.upsert_silver(spark, path2, b, scratch)
    ingest.upsert_silver(spark, path2, a, scratch)
    assert same(first, ingest.read_silver(spark, path2))
    direct = silver.dedup_silver(
        ingest.shape.silver_versions(read_table(spark, d, "bronze_klines")).withColumn("_o", F.lit(1))
        .unionByName(updates.withColumn("_o", F.lit(0))), "_o")
    assert same(first, direct)


def test_lake_write_replaces_only_touched_days(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    rows = ingest._bronze_from_pages(spark, d).cache()
    path = scratch + "/lake"
    lake.lake_write(rows, path)
    lake.lake_write(rows, path)
    schema = lake.lake_schema(rows.schema)
    back = lake.read_lake(spark, path, schema)
    assert back.count() == rows.count()
    first_day = rows.agg(F.min("_partition_date")).first()[0]
    lake.lake_write(rows.filter(F.col("_partition_date") == first_day), path)
    assert lake.read_lake(spark, path, schema).count() == rows.count()
    parts = os.listdir(path)
    assert any(p.startswith("part_exchange=") for p in parts)
    sym_dirs = [s for p in parts if p.startswith("part_exchange=") for s in os.listdir(os.path.join(path, p))]
    assert all("/" not in s for s in sym_dirs)
    assert lake.read_lake(spark, path, schema).schema["part_interval"].dataType.simpleString() == "string"


def test_quality_gate_order_and_raise(spark):
    empty = spark.createDataFrame([], "symbol string, n long")
    bad = spark.createDataFrame([("ABC/USDT", 3)], "symbol string, n long")
    checks = [quality.Check("a", lambda: empty), quality.Check("b", lambda: bad), quality.Check("c", lambda: empty)]
    report = quality.quality_gate(spark, checks, raise_on_failure=False).orderBy("position").collect()
    assert [(r["check_name"], r["violations"], r["status"]) for r in report] == [
        ("a", 0, "pass"), ("b", 1, "fail"), ("c", None, "skipped")]
    with pytest.raises(quality.QualityGateError, match="ABC/USDT"):
        quality.quality_gate(spark, checks)
    assert quality.quality_gate(spark, [quality.Check("a", lambda: empty)]).first()["status"] == "pass"
