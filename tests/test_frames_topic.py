"""Frame parsing, tick-topic decoding and symbol handling on small built inputs.

All messages below are made up for the tests.
"""

import json
from datetime import datetime, timezone

from candleforge import schemas
from candleforge.sources import topic

RECEIVED = datetime(2026, 11, 25, tzinfo=timezone.utc)


def base_message(**k_overrides):
    k = {"t": 1795478940000, "T": 1795478999999, "s": "BTCUSDT", "i": "1m", "o": "100.5", "c": "101.0",
         "h": "102.0", "l": "99.5", "v": "12.25", "n": 30, "x": True, "q": "1234.5"}
    k.update(k_overrides)
    return {"stream": "btcusdt@kline_1m", "data": {"e": "kline", "E": 1795478958821, "s": "BTCUSDT", "k": k}}


def frames_df(spark, payloads):
    rows = [(i, 1, RECEIVED, p if isinstance(p, bytes) else json.dumps(p).encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.WS_FRAMES)


def tick_value(**over):
    v = {"exchange": "corvex", "symbol": "KORA/USDT", "interval": "1m", "open_time": 1795479120000,
         "close_time": 1795479179999, "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10.0,
         "quote_volume": 15.0, "trade_count": 3, "is_closed": True, "ts": 1795479180744}
    v.update(over)
    return json.dumps(v).encode()


def records_df(spark, values):
    rows = [(b"k", v, "market.klines.v1", 0, i, RECEIVED, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TICK_TOPIC)


def test_topic_decode_and_dead_letters(spark):
    bad_count = json.loads(tick_value())
    bad_count["trade_count"] = 12.25
    null_volume = json.loads(tick_value())
    null_volume["volume"] = None
    missing_close = json.loads(tick_value())
    del missing_close["close"]
    values = [tick_value(), tick_value(trade_count=12.0), json.dumps(bad_count).encode(), json.dumps(null_volume).encode(),
              json.dumps(missing_close).encode(), None, b"\xff", b'{"exchange": "cor', tick_value(volume="10")]
    df = records_df(spark, values)
    ticks = topic.decode_ticks(df).orderBy("offset").collect()
    assert [r["offset"] for r in ticks] == [0, 1]
    dead = {r["offset"]: (r["reason"], r["raw_b64"]) for r in topic.tick_dead_letters(df).collect()}
    assert {o: d[0] for o, d in dead.items()} == {2: "schema_validation_error", 3: "schema_validation_error",
                                                  4: "schema_validation_error", 5: "decode_error", 6: "decode_error",
                                                  7: "decode_error", 8: "schema_validation_error"}
    assert dead[5][1] == ""
