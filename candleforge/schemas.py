"""Declared schemas of the landed tables and of the tables the jobs write."""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
DT = T.DateType()
B = T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE_KLINES = _struct(
    ("ingested_at", TS), ("exchange", S), ("symbol", S), ("interval", S), ("open_time", L),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D), ("close_time", L),
    ("quote_asset_volume", D), ("trade_count", I), ("_source_file", S), ("_partition_date", DT),
)

SILVER_KLINES = _struct(
    ("exchange", S), ("symbol", S), ("interval", S), ("open_time", TS), ("close_time", TS),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D), ("quote_volume", D),
    ("trade_count", I), ("ingested_at", TS), ("_partition_date", DT),
)
SILVER_COLUMNS = [f.name for f in SILVER_KLINES.fields]
BRONZE_COLUMNS = [f.name for f in BRONZE_KLINES.fields]

WS_FRAMES = _struct(("frame_id", L), ("conn_id", I), ("received_at", TS), ("payload", T.BinaryType()))

TICK_TOPIC = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", TS), ("timestampType", I),
)

KLINE_PAGES = _struct(
    ("page_id", L), ("exchange", S), ("request_symbol", S), ("interval", S), ("since_ms", L),
    ("until_ms", L), ("fetched_at", TS), ("body", S),
)

MARKETS = _struct(("symbol", S), ("id", S), ("exchange", S), ("base", S), ("quote", S), ("active", B))

COIN_PAGES = _struct(
    ("page_id", L), ("snapshot_date", DT), ("page_no", I), ("per_page", I), ("fetched_at", TS), ("body", S),
)

TICK_FIELDS = [
    ("exchange", S), ("symbol", S), ("interval", S), ("open_time", L), ("close_time", L),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D), ("quote_volume", D),
    ("trade_count", I), ("is_closed", B), ("ts", L),
]
TICK_COLUMNS = [n for n, _ in TICK_FIELDS]

SIGNAL_COLUMNS = [
    "detected_at", "exchange", "symbol", "interval", "signal_type", "value", "threshold",
    "description", "open_time",
]

LANDED = {
    "bronze_klines": BRONZE_KLINES,
    "ws_frames": WS_FRAMES,
    "tick_topic": TICK_TOPIC,
    "kline_pages": KLINE_PAGES,
    "markets": MARKETS,
    "coin_pages": COIN_PAGES,
}
