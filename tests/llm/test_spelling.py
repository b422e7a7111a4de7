"""Spelling variants against brute force. All words are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from candleforge.llm import bloom, spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(counts, ratio=2):
    found = {}
    for word, n in counts.items():
        close = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = close[0][1] if close and -close[0][0] >= ratio * n else None
        found[word] = form, n, len(close), counts.get(form)
    rows = {}
    for word, (form, n, n_near, form_n) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = form, root, n, n_near, form_n
    return rows


def test_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    counts = {"".join(rng.choices("abcdé", k=rng.randrange(1, 6))): rng.randrange(1, 60) for _ in range(500)}
    counts |= {"a" * k: 2**k for k in range(1, 14)}
    counts |= {"straße": 9, "strasse": 4, "strase": 2, "日本語": 5, "日本": 1, "😀a": 1, "😀b": 7, "x" * 3000: 3, "x" * 2999: 8}
    df = spark.createDataFrame([*counts.items(), (None, 4), ("", 2)], "word string, n int").withColumn("form", F.lit("other"))
    for most_blocks in (bloom.MOST_BLOCKS, 8):
        monkeypatch.setattr(spelling, "build_bloom", lambda keys, m=most_blocks: bloom.build_bloom(keys, m))
        rows = spelling.group_variants(df).collect()
        assert {r["word"]: tuple(r)[1:] for r in rows} == brute_force(counts) and len(rows) == len(counts)
    assert spelling.group_variants(df.limit(0)).count() == 0


def test_runs_and_frequent_words(spark):
    df = spark.createDataFrame([("Élan ÉLAN, it's x1y STRASSE\nStraße", 1), (None, 2), ("", 3)], "text string, id int")
    words = df.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert [r[0] for r in words.collect()] == ["Élan", "Élan", "it", "s", "x", "y", "strasse", "straße"]
    assert {tuple(r) for r in spelling.frequent_words(words, letters=4, least=2).collect()} == {("Élan", 2)}


def test_a_filter_holds_all_its_keys(spark):
    keys, others = np.random.default_rng(3).integers(0, 2**64, (2, 6000), dtype=np.uint64)
    df = spark.createDataFrame([(k % 3, int(v.view(np.int64))) for k, v in enumerate(keys)], "shard int, key long")
    found = bloom.build_bloom(df)
    assert all(found.has(keys[k::3], k).all() for k in range(3))
    assert found.has(others, 0).mean() < 0.01 and not found.has(keys, 9).any()
