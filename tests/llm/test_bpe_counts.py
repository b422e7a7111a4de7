"""Token counts against the tokenizers library. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from candleforge.llm import bpe_counts


def naive_count(ranks, piece):
    """Merge the first pair of lowest rank, over and over."""
    parts = list(piece)
    while pairs := [(ranks[pair], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]:
        k = min(pairs)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return len(parts)


def test_merging_by_heap_equals_merging_by_search():
    rng = random.Random(1)
    ranks = {}
    symbols = list("abc")
    while len(ranks) < 40:
        pair = rng.choice(symbols), rng.choice(symbols)
        if pair not in ranks and len("".join(pair)) < 9:
            ranks[pair] = len(ranks)
            symbols.append("".join(pair))
    merges = bpe_counts.Merges(ranks)
    for n in range(60):
        piece = "".join(rng.choices("aabc", k=n))
        assert merges.count(piece) == naive_count(ranks, piece)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    model = os.path.join(os.environ["TOKENIZER_DIR"], bpe_counts.MODEL)
    rng = random.Random(2)
    odd = ["'s", "'", "it's", "WE'LL", "  ", "\n", "\t", "\x1f", "\x85", " ", "﻿", "é", "日本", "١", "½", "😀", "՘", "<|endoftext|>", "<|endof", "#!", "x" * 60, "1234"]
    texts = [None, "", " ", "\n\n  a", "a" * 30_000, "=" * 5000, "word " * 40_000, "Straße, naïve!\r\n" * 50]
    texts += ["".join(rng.choices([*odd, " ", "word", "Of"], k=rng.randrange(1, 60))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    rows = bpe_counts.count_tokens(docs, bpe_counts.load_merges(model)).orderBy("doc_id").collect()
    library = Tokenizer.from_file(model)
    wanted = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r["n_tokens"] for r in rows] == wanted
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in rows] == [n > 1024 for n in wanted]
    assert bpe_counts.count_tokens(docs.limit(0), bpe_counts.Merges([])).count() == 0
