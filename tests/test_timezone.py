"""Results do not depend on the session time zone (every bucket is epoch arithmetic in UTC)."""

import os

import pytest

from candleforge.plans import live, marts


@pytest.mark.parametrize("query", [marts.daily_candles, marts.hourly_candles, marts.market_regime,
                                   marts.data_health, marts.intraday_volume_profile, live.frame_dead_letters])
def test_same_rows_in_another_zone(spark, data_root, query):
    d = os.path.join(data_root, "sf0.001")
    drop = {"ts_utc", "computed_at"}
    utc = query(spark, d)
    cols = [c for c in utc.columns if c not in drop]
    utc_rows = utc.select(*cols).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = query(spark, d).select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, utc_rows), key=repr) == sorted(map(tuple, other), key=repr)
