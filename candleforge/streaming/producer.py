"""The tick producer: raw WebSocket frames as a stream -> validated ticks on the tick topic.

Each micro-batch classifies its frames (tick, skipped, dead letter),
publishes the ticks as JSON values keyed ``exchange:symbol:interval`` (LZ4), and
writes the dead letters. Files are dealt by key: each holds whole markets, or a
range of one busy market's frames, and file by file every market's ticks stand
in frame order.  Outputs of
a batch are written to that batch's own partition, so a replayed batch
replaces rather than repeats its records.  With no message-bus connector on
the classpath the topic is a folder of JSON files; ``publish_stream`` is the
place to swap in a bus sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleforge.schemas import TICK_FIELDS
from candleforge.sources import frames as fr
from candleforge.sources import lake

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("frame_id", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
    + [T.StructField(n, t) for n, t in TICK_FIELDS]
)
FRAME_DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("raw_b64", T.StringType()),
    T.StructField("topic", T.StringType()), T.StructField("ts_utc", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])


class TickProducer:
    def __init__(self, spark: SparkSession, root: str, exchange: str = fr.DEFAULT_EXCHANGE,
                 topic: str = fr.DEFAULT_TOPIC, topic_partitions: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.exchange = exchange
        self.topic = topic
        self.topic_partitions = topic_partitions
        self.topic_path = f"{self.root}/topic"
        self.dead_letter_path = f"{self.root}/dead_letters"
        self.checkpoint = f"{self.root}/_checkpoints/producer"

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        run = lake.run_name(batch)
        batch = batch.persist()
        try:
            ticks = fr.parse_ticks(batch, self.exchange)
            records = ticks.select(
                "frame_id",
                F.concat_ws(":", "exchange", "symbol", "interval").alias("key"),
                F.to_json(F.struct(*fr.TICK_OUTPUT)).alias("value"),
                *fr.TICK_OUTPUT,
            )
            ordered = records.repartitionByRange(self.topic_partitions, "key", "frame_id").sortWithinPartitions("key", "frame_id")
            out = ordered.withColumns({"_run": F.lit(run), "_batch_id": F.lit(batch_id)})
            (
                out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .option("compression", "lz4").partitionBy("_run", "_batch_id").json(self.topic_path)
            )
            dead = fr.frame_dead_letters(batch, self.topic, self.exchange)
            dead = dead.withColumns({"_run": F.lit(run), "_batch_id": F.lit(batch_id)})
            lake.overwrite_partitions(dead, self.dead_letter_path, ["_run", "_batch_id"])
        finally:
            batch.unpersist()

    def start(self, frames: DataFrame, available_now: bool = False, interval: str = "10 seconds"):
        w = frames.writeStream.foreachBatch(self.publish).option("checkpointLocation", self.checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        q = w.start()
        if available_now:
            q.awaitTermination()
        return q

    def published(self) -> DataFrame:
        try:
            return self.spark.read.schema(PUBLISHED_SCHEMA).json(self.topic_path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e):
                return self.spark.createDataFrame([], PUBLISHED_SCHEMA)
            raise

    def dead_letters(self) -> DataFrame:
        return lake.read_or_empty(self.spark, self.dead_letter_path, FRAME_DEAD_LETTER_SCHEMA)
