"""Tables that are rebuilt as a whole in a lasting place.

Every build goes into a folder of its own. Only when it is complete does one small row name it as the newest, so a
reader sees either the old or the new tables, and a failed build changes nothing. Older builds stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.sources.lake import read_or_empty

PUBLISHED = "number long, build string, tables array<string>, published_at timestamp"


class Builds:
    """The builds under ``folder``. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.published = f"{self.folder}/published"

    def _newest(self) -> DataFrame:
        schema = self.spark.createDataFrame([], PUBLISHED).schema
        return read_or_empty(self.spark, self.published, schema).orderBy(F.desc("number")).limit(1)

    def start(self) -> str:
        """The folder of a new build; its tables are subfolders."""
        return f"{self.folder}/builds/{uuid.uuid4().hex[:12]}"

    def publish(self, build: str, tables: list[str]) -> None:
        """Make a complete build the one that readers find."""
        newest = self._newest().first()
        row = self.spark.createDataFrame([(newest.number + 1 if newest else 1, build, tables)], "number long, build string, tables array<string>")
        row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.published)

    def tables(self) -> dict[str, DataFrame]:
        """The tables of the newest build; none before the first."""
        newest = self._newest().first()
        return {name: self.spark.read.parquet(f"{newest.build}/{name}") for name in newest.tables} if newest else {}
