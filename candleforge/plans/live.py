"""Live-feed jobs: WebSocket frames, the tick topic, the consumer's tables and signals.

Streaming jobs run over the landed tables as file streams; the functions
here run them to the end of the available data (``availableNow``) in a fresh
folder under ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleforge import AS_OF_DEFAULT, schemas
from candleforge.functions.timecols import as_epoch_seconds, ts_lit
from candleforge.operators import quality, serving
from candleforge.operators import signals as sig
from candleforge.plans import ingest, marts
from candleforge.session import new_work_dir
from candleforge.sources import frames as fr
from candleforge.sources import lake, topic
from candleforge.sources.tables import read_stream, read_table
from candleforge.streaming.consumer import ConsumerPaths, TickConsumer
from candleforge.streaming import recovery
from candleforge.streaming.producer import TickProducer
from candleforge.streaming.trades import TradeLoader

LIVE_OUTPUT = ["exchange", "symbol", "interval", "open_time", "close_time", "open", "high", "low", "close",
               "volume", "quote_volume", "trade_count", "is_closed"]


# -- frames -------------------------------------------------------------------

def frame_parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.parse_ticks(read_table(spark, data_dir, "ws_frames"))


def frame_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.frame_dead_letters(read_table(spark, data_dir, "ws_frames")).drop("seen_at")


def stream_symbol_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.raw_symbols(read_table(spark, data_dir, "ws_frames"))


def tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic records that the producer has written to its sink, one per frame_id."""
    producer = TickProducer(spark, new_work_dir(spark, "publish"))
    producer.start(read_stream(spark, data_dir, "ws_frames"), available_now=True)
    records = producer.published().dropDuplicates(["frame_id"])
    return records.select("frame_id", F.col("key").alias("key_text"), F.col("value").alias("value_json"))


def tick_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the frames as a stream; the published ticks, one per frame_id."""
    producer = TickProducer(spark, new_work_dir(spark, "producer"))
    producer.start(read_stream(spark, data_dir, "ws_frames"), available_now=True)
    return producer.published().dropDuplicates(["frame_id"]).select(
        "frame_id", F.col("key").alias("key_text"), *fr.TICK_OUTPUT
    )


def trade_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades that the live feed reports, each once however often the feed repeats it."""
    loader = TradeLoader(spark, new_work_dir(spark, "trades"))
    loader.start(read_stream(spark, data_dir, "ws_frames"), available_now=True)
    return loader.trades()


# -- tick topic (batch forms) -------------------------------------------------

def _records(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "tick_topic")


def tick_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.tick_dead_letters(_records(spark, data_dir)).dropDuplicates(topic.POSITION).drop("seen_at")


def closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = topic.decode_ticks(_records(spark, data_dir)).dropDuplicates(topic.POSITION)
    return topic.closed_candles(ticks).drop("record_ts")


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = fr.frame_dead_letters(read_table(spark, data_dir, "ws_frames")).select(
        F.lit("ws_frames").alias("source"), "reason", "seen_at"
    )
    records = topic.tick_dead_letters(_records(spark, data_dir)).dropDuplicates(topic.POSITION).select(
        F.lit("tick_topic").alias("source"), "reason", "seen_at"
    )
    return frames.unionByName(records).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("letters"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )


def historical_signal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = sig.replay_stats(sig.historical_candles(marts.stg(spark, data_dir)))
    return sig.detect_signals(stats)


# -- tick topic (streams) -----------------------------------------------------

def tick_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic as a stream from its earliest record into a table; the valid ticks, one per position."""
    root = new_work_dir(spark, "tick-read")
    q = (
        topic.decode_ticks(read_stream(spark, data_dir, "tick_topic"))
        .writeStream.format("parquet")
        .option("path", root + "/ticks")
        .option("checkpointLocation", root + "/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    schema = topic.decode_ticks(_records(spark, data_dir)).schema
    return lake.read_or_empty(spark, root + "/ticks", schema).dropDuplicates(topic.POSITION)


def feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_lag(tick_stream_read(spark, data_dir))


def run_consumer(spark: SparkSession, data_dir: str, landing: bool = True, signals: bool = True,
                 base_silver: bool = False, failing_attempts: int = 0) -> TickConsumer:
    """Run the tick consumer over the whole topic in a fresh folder and return it for reading."""
    root = new_work_dir(spark, "consumer")
    paths = ConsumerPaths(root)
    if base_silver:
        paths.base_silver = root + "/base_silver"
        paths.merged_silver = root + "/merged_silver"
        base = ingest.read_table(spark, data_dir, "bronze_klines")
        ingest._store_silver(spark, base, paths.base_silver)
        ingest._store_silver(spark, base, paths.merged_silver)
    consumer = TickConsumer(spark, paths)
    if failing_attempts:
        consumer.sink = recovery.failing_first(consumer.flush_closed, failing_attempts)
    consumer.start(read_stream(spark, data_dir, "tick_topic"), available_now=True, landing=landing, signals=signals)
    return consumer


def latest_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_consumer(spark, data_dir, signals=False).live_table().select(*LIVE_OUTPUT)


def tick_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [c for c in schemas.SILVER_COLUMNS if c != "ingested_at"]
    return run_consumer(spark, data_dir, signals=False).silver_table().select(*cols)


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_consumer(spark, data_dir, signals=False, base_silver=True).merged_silver_table()


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_consumer(spark, data_dir, landing=False).stats_table().select(
        "exchange", "symbol", "interval", "open_time", "partition", "offset", "volume", "candle_range",
        "history_size", "vol_zscore", "atr",
    )


def consumer_flush_dead_letters(spark: SparkSession, data_dir: str, failing_attempts: int = 3) -> DataFrame:
    """What the consumer sets aside when its sink fails ``failing_attempts`` times in a row for every micro-batch."""
    letters = run_consumer(spark, data_dir, signals=False, failing_attempts=failing_attempts).dead_letter_table()
    return letters.where("reason = 'flush_failed_exhausted'").select(
        *topic.POSITION, F.col("seen_at").alias("timestamp"), "reason", "error", "raw_b64", "topic", "ts_utc"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an outage in which the consumer stored nothing: its dead letters replayed into stored silver."""
    consumer = run_consumer(spark, data_dir, signals=False, failing_attempts=3)
    silver_path = consumer.paths.root + "/stored_silver"
    ingest._store_silver(spark, read_table(spark, data_dir, "bronze_klines"), silver_path)
    recovery.replay_letters(consumer, silver_path)
    return recovery.replayed_rows(consumer, silver_path)


def _stats(spark, data_dir) -> DataFrame:
    return run_consumer(spark, data_dir, landing=False).stats_table()


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.volume_spikes(_stats(spark, data_dir))


def large_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.large_candles(_stats(spark, data_dir))


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_consumer(spark, data_dir, landing=False).signals_table()


def signal_expiry(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT, days: int = 7) -> DataFrame:
    """Drop signals detected ``days`` or more before ``as_of``, rewriting only the affected day partitions."""
    consumer = run_consumer(spark, data_dir, landing=False)
    expire_signals(spark, consumer.paths.signals, as_of, days, consumer.paths.root + "/_staging")
    return consumer.signals_table()


def expire_signals(spark: SparkSession, path: str, as_of, days: int, staging_root: str) -> None:
    """Retention on the signals table, partitioned by day, run and micro-batch.

    What the touched days keep is staged first and replaces their partitions one by one; only then are partitions
    removed of which nothing is kept. A job that stops midway may leave expired signals, never lose others.
    """
    from candleforge.streaming.consumer import SIGNALS_SCHEMA
    parts = ["detected_date", "_run", "_batch_id"]
    keys = [T.StructField("_run", T.StringType()), T.StructField("_batch_id", T.LongType())]
    stored = lake.read_or_empty(spark, path, T.StructType([*SIGNALS_SCHEMA.fields, *keys]))
    first_kept_day = (as_epoch_seconds(as_of) - days * 86_400) // 86_400
    touched = stored.filter(F.unix_date(F.col("detected_date")) <= F.lit(first_kept_day))
    kept = sig.expire(touched, ts_lit(as_epoch_seconds(as_of)), days)
    staged = staging_root.rstrip("/") + "/expiry-" + uuid.uuid4().hex[:12]
    kept.write.parquet(staged)
    kept = spark.read.schema(kept.schema).parquet(staged)
    gone = touched.select(*parts).distinct().join(kept.select(*parts).distinct(), parts, "left_anti").collect()
    if not kept.isEmpty():
        lake.overwrite_partitions(kept, path, parts)
    for day, run, batch in gone:
        lake.remove_folder(spark, f"{path.rstrip('/')}/detected_date={day}/_run={run}/_batch_id={batch}")
    lake.remove_folder(spark, staged)


def live_price_feed(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return serving.live_price_feed(latest_klines(spark, data_dir), limit)


def signal_feed(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return serving.signal_feed(stream_signals(spark, data_dir), limit)
