"""The tick consumer's landing query: newest tick per candle, replays, reruns and flush failures.

The records are made up for the tests.
"""

import base64
import json
import os

from pyspark.sql import functions as F

from candleforge import schemas
from candleforge.plans import live


def value(rec, **over):
    v = json.loads(rec[1])
    v.update(over)
    return (rec[0], json.dumps(v).encode(), *rec[2:])


def stream(spark, folder):
    return spark.readStream.schema(schemas.TICK_TOPIC).option("maxFilesPerTrigger", 1).parquet(folder)


def test_replay_equals_a_run_without_an_outage(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    merged = live.stream_silver_merge(spark, d)
    replayed = live.dead_letter_replay(spark, d)
    keys = live.tick_consumer(spark, d).select("exchange", "symbol", "interval", "open_time")
    want = merged.join(keys, keys.columns, "left_semi")
    assert replayed.count() == keys.count() > 0
    assert replayed.exceptAll(want.select(*replayed.columns)).count() == 0


def test_signal_expiry_drops_old_signals(spark, data_root):
    from datetime import datetime, timedelta

    d = os.path.join(data_root, "sf0.01")
    as_of = "2026-12-04 00:00:00"
    kept = live.signal_expiry(spark, d, as_of=as_of)
    everything = live.stream_signals(spark, d)
    cutoff = datetime(2026, 12, 4) - timedelta(days=7)
    want = everything.filter(F.col("detected_at") > F.lit(cutoff))
    assert 0 < kept.count() < everything.count()
    assert kept.exceptAll(want).count() == 0 and want.exceptAll(kept).count() == 0
