"""UTC time helpers built from epoch arithmetic, independent of the session zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candle interval labels and their lengths in milliseconds; any other label
# counts as one minute.
INTERVAL_MS = {
    "1m": 60_000,
    "3m": 180_000,
    "5m": 300_000,
    "15m": 900_000,
    "30m": 1_800_000,
    "1h": 3_600_000,
    "2h": 7_200_000,
    "4h": 14_400_000,
    "6h": 21_600_000,
    "8h": 28_800_000,
    "12h": 43_200_000,
    "1d": 86_400_000,
}
DEFAULT_INTERVAL_MS = 60_000
ACCEPTED_INTERVALS = list(INTERVAL_MS)


def as_epoch_seconds(as_of) -> int:
    """Whole epoch seconds of ``as_of`` (a ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` in UTC)."""
    if isinstance(as_of, (int, float)):
        return int(as_of)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp())


def ts_lit(epoch_seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(int(epoch_seconds)))


def interval_ms(interval: Column) -> Column:
    lookup = F.create_map(*[x for k, v in INTERVAL_MS.items() for x in (F.lit(k), F.lit(v).cast("long"))])
    return F.coalesce(F.try_element_at(lookup, interval), F.lit(DEFAULT_INTERVAL_MS).cast("long"))


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def utc_date_of_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3_600)) * F.lit(3_600))


def hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3_600)), F.lit(24)).cast("int")


def midnight(d: Column) -> Column:
    """A UTC date as the timestamp of its midnight."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))


def trunc_second(ts: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts))
