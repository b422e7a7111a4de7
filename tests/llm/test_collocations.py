"""Collocations against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from candleforge.llm import collocations


def brute_force(texts, longest, least, inside, top):
    counts, totals = {}, Counter()
    for text, lang in texts:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        kept = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * b >= inside * a for p, b in candidates.items()):
                continue
            w = phrase.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, (l, r) = min((1_000_000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            kept.append((-score, -a, phrase.encode(), phrase, a, l, r, totals[lang], score))
        rows += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(kept)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("longest", "sampled"), [(3, 0.2), (3, 0.0), (4, 1.0)])
def test_collocations_equal_brute_force(spark, monkeypatch, longest, sampled):
    rng = random.Random(longest)
    texts = [(None, "en"), ("", "en"), (" ,. ", "xx"), ("New York\vNew York " * 40, None)]
    for k in range(300):
        words = rng.choices("a b c D é, f\t g. the New York of\n  ! h i".split(" "), k=rng.randrange(60))
        texts.append((" ".join(words), rng.choice(["en", "de"])))
    monkeypatch.setattr(collocations, "SAMPLED", sampled)
    docs = spark.createDataFrame(texts, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase")
    rows = collocations.collocations(docs, longest, 10, 50, 90).collect()
    assert sorted(map(tuple, rows)) == brute_force(texts, longest, 10, 50, 90)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = b"a b. c" * 2_000_000
    assert b".".join(collocations._slices(text)) == text and len([*collocations._slices(text)]) > 2


def test_the_score_is_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_019, 3_000_000_021, 3_000_000_037
    got = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(collocations.score_of_cut()).first()[0]
    assert got == 1_000_000 * a * a // (l * r)
