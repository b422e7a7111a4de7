"""Page parsers against brute-force Python over the landed pages (sf0.01 and the odd tables)."""

import json
import os

import pyarrow.parquet as pq
import pytest

from candleforge.plans import ingest


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _ms(ts):
    return int(ts.timestamp() * 1000)


def brute_page_candles(path):
    best = {}
    for p in pq.read_table(path).to_pylist():
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for pos, el in enumerate(body):
            if not isinstance(el, list) or len(el) != 6 or isinstance(el[0], bool) or not isinstance(el[0], (int, float)):
                continue
            t = int(el[0])
            if not (p["since_ms"] <= t < p["until_ms"]):
                continue
            key = (p["exchange"], p["request_symbol"], p["interval"], t)
            rank = (_ms(p["fetched_at"]), p["page_id"], -pos)
            vals = [None if v is None else float(v) for v in el[1:]]
            if key not in best or rank > best[key][0]:
                best[key] = (rank, vals, p["page_id"])
    return {k: (v[1], v[2]) for k, v in best.items()}


def test_page_candles_brute_force(spark, data_dir):
    want = brute_page_candles(os.path.join(data_dir, "kline_pages.parquet"))
    got = ingest.page_candles(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        vals, page = want[(r["exchange"], r["request_symbol"], r["interval"], r["open_time"])]
        assert [r["open"], r["high"], r["low"], r["close"], r["volume"]] == vals
        assert r["page_id"] == page


def brute_top_coins(path, top=100):
    runs = {}
    for p in pq.read_table(path).to_pylist():
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for pos, coin in enumerate(body):
            if isinstance(coin, dict) and isinstance(coin.get("id"), str):
                runs.setdefault((p["snapshot_date"], _ms(p["fetched_at"])), []).append(((p["page_no"], pos, p["page_id"]), coin))
    out = {}
    for run, coins in runs.items():
        seen = []
        for _, coin in sorted(coins, key=lambda x: x[0]):
            if coin["id"] not in {c["id"] for c in seen}:
                seen.append(coin)
        for seq, coin in enumerate(seen[:top], start=1):
            out[(run[0], run[1], coin["id"])] = (seq, coin)
    return out


def test_top_coins_brute_force(spark, data_dir):
    want = brute_top_coins(os.path.join(data_dir, "coin_pages.parquet"))
    got = ingest.top_coins(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        seq, coin = want[(r["snapshot_date"], _ms(r["fetched_at"]), r["coin_id"])]
        assert r["seq"] == seq
        assert json.loads(r["payload"]) == coin
