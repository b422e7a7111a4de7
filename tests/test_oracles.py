"""Every dataset with a DuckDB statement equals it, on the small and on the odd tables."""

import os

import duckdb
import pytest

from candleforge.operators.duckdb_sql import ORACLES
from candleforge.plans import live, marts
from frames_compare import compare, to_pandas

QUERIES = {name: getattr(marts, name, None) or getattr(live, name) for name in ORACLES}
TABLES = ["bronze_klines", "ws_frames", "tick_topic", "kline_pages", "markets", "coin_pages"]
BUILD_TIME = {"ingested_at", "updated_at", "computed_at"}


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, tables, name):
    data_dir, con = tables
    expected = con.execute(ORACLES[name]).fetchdf()
    df = QUERIES[name](spark, data_dir)
    cols = [c for c in df.columns if c in expected.columns and c not in BUILD_TIME or c == "computed_at" and c in expected.columns]
    actual = to_pandas(df.select(*cols))
    problems = compare(actual, expected[cols], max_unit_diff_share=0.05)
    assert not problems, problems
