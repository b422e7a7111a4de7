"""Read landed tables with their declared schemas (nothing is inferred)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candleforge import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    schema = schemas.LANDED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table of ``data_dir`` as a streaming file source, from its first file."""
    reader = spark.readStream.schema(schemas.LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file source takes a single file only through a pattern; this one fits the table's own path alone.
    return reader.parquet(table_path(data_dir, name).removesuffix("t") + "[t]")
