"""Tables that are folders, new checkpoints over stored tables, partial reruns, expiry and odd inputs.

All rows are made up for the tests.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from candleforge.functions.jsonvalid import json_double
from candleforge.operators.analysis import _pearson
from candleforge.plans.live import tick_stream_read
from candleforge.schemas import WS_FRAMES
from candleforge.sources import lake, pages
from candleforge.sources.builds import Builds
from candleforge.streaming.producer import PUBLISHED_SCHEMA, TickProducer
from test_frames_topic import base_message, frames_df


def test_a_partial_rerun_keeps_the_rest_of_the_day(spark, scratch):
    schema = "exchange string, symbol string, interval string, open_time long, close double, request_symbol string, _partition_date date"
    day = dt.date(2026, 9, 2)
    rows = [("corvex", "A/B", "1m", t, 1.0, "AB", day) for t in range(5)]
    lake.lake_merge(spark.createDataFrame(rows, schema), scratch + "/lake", scratch + "/staging")
    lake.lake_merge(spark.createDataFrame([("corvex", "A/B", "1m", 3, 2.0, "AB", day)], schema), scratch + "/lake", scratch + "/staging")
    stored = {r["open_time"]: r["close"] for r in spark.read.parquet(scratch + "/lake").collect()}
    assert stored == {0: 1.0, 1: 1.0, 2: 1.0, 3: 2.0, 4: 1.0}
    assert os.listdir(scratch + "/staging") == []


def test_failed_pages_say_why(spark):
    bodies = ["[[1,2,3,4,5,6]]", "[]", '{"code":-1121,"msg":"Invalid symbol."}', "[[1,2", "7", "[1]"]
    rows = [(k, "corvex", "X", "1m", 0, 1, None, body) for k, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, exchange string, request_symbol string, interval string, since_ms long, until_ms long, fetched_at timestamp, body string")
    found = {r["page_id"]: (r["reason"], r["error_code"], r["error_msg"]) for r in pages.failed_pages(df).collect()}
    assert found == {2: ("error_response", -1121, "Invalid symbol."), 3: ("invalid_json", None, None), 4: ("unexpected_body", None, None), 5: ("unexpected_body", None, None)}


def test_numeric_strings(spark):
    rows = spark.createDataFrame([(json.dumps(x),) for x in ("12d", "12.5", "1e3", "", "x")], "j string")
    found = [r[0] for r in rows.select(json_double(F.parse_json("j"), allow_string=True)).collect()]
    assert found == [None, 12.5, 1000.0, None, None]


def test_a_constant_series_has_no_correlation(spark):
    same, other = [0.6931471805599453] * 29, [float(k) for k in range(29)]
    row = spark.createDataFrame([(same, other)], "a array<double>, b array<double>").select(_pearson(F.col("a"), F.col("b")), _pearson(F.col("b"), F.col("b"))).first()
    assert row[0] is None and abs(row[1] - 1) < 1e-12


def test_a_rebuild_replaces_all_tables_and_a_failed_one_none(spark, scratch):
    builds = Builds(spark, scratch + "/gold")
    assert builds.tables() == {}
    for n in (3, 5):
        build = builds.start()
        spark.range(n).write.parquet(build + "/one")
        spark.range(n + 1).write.parquet(build + "/two")
        builds.publish(build, ["one", "two"])
    spark.range(9).write.parquet(builds.start() + "/one")
    later = Builds(spark, scratch + "/gold").tables()
    assert {name: rows.count() for name, rows in later.items()} == {"one": 5, "two": 6}


def test_ticks_stand_in_frame_order_file_by_file(spark, scratch):
    busy, quiet = [base_message(n=k) for k in range(300)], [base_message(s="ABCBTC", n=k) for k in range(9)]
    frames_df(spark, [*busy[:150], *quiet, *busy[150:]]).repartition(5).write.parquet(scratch + "/ws_frames.parquet")
    producer = TickProducer(spark, scratch + "/out", topic_partitions=4)
    producer.start(spark.readStream.schema(WS_FRAMES).parquet(scratch + "/ws_frames.parquet"), available_now=True)
    files = sorted({r[0] for r in producer.published().select(F.input_file_name()).collect()})
    assert len(files) == 4
    seen = [(r["key"], r["frame_id"]) for f in files for r in spark.read.schema(PUBLISHED_SCHEMA).json(f).coalesce(1).collect()]
    assert seen == sorted(seen) and len(seen) == 309
