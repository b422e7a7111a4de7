"""Relational sink of the regime job: append rows over JDBC in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None,
                partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` at ``url`` (created if absent), ``batch_size`` rows per insert batch.

    ``partitions`` caps the concurrent connections.  Spark retries a failed task
    with a new transaction per partition; make the target idempotent (a key
    with replace-on-conflict, or a staging table swapped in) where a retried
    batch must not duplicate rows.
    """
    out = df.coalesce(partitions) if partitions else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
