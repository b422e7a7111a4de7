"""Corpus operators against brute force, exact round trips and planted cases. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from candleforge.llm import chat, cotraining, jaccard, mixing, pieces, quality_rules, toxicity, urlfilter, warc, winnow
from candleforge.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(400)) for _ in range(n))


def test_near_classes_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "one two", "One  TWO", "é x", "word " * 40, "", " \n"]
    for _ in range(12):
        words = prose(rng, rng.randrange(5, 120)).split()
        for _ in range(rng.randrange(1, 12)):
            copy = [w if rng.random() > 0.03 else "z" + str(rng.random()) for w in words]
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = documents(spark, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_classes(docs.union(docs)).collect()}
    assert got == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    assert jaccard.near_classes(docs.limit(0)).count() == 0


def test_one_text_counts_of_a_repeated_doc_id(spark):
    rng = random.Random(6)
    texts = sorted([prose(rng, 20), prose(rng, 30)], key=lambda t: hashlib.md5(t.encode()).digest())
    rows = [(1, texts[0]), (2, texts[1]), (2, None), (2, texts[0]), (2, " "), (3, texts[1] + " z"), (4, None), (4, "")]
    got = jaccard.near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    n = [len(t.split()) - 4 for t in texts]
    assert sorted(map(tuple, got)) == [(1, n[0], 1), (2, n[0], 1), (3, n[1] + 1, 3), (4, 0, 4)]
    alone = jaccard.near_classes(spark.createDataFrame(rows[1:5], "doc_id long, text string")).collect()
    assert [tuple(r) for r in alone] == [(2, n[0], 2)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 101: 100}


def test_fingerprints_keep_the_rightmost_minimum_and_match_shared_runs(spark):
    rng = random.Random(2)
    shared = prose(rng, winnow.WINDOW + winnow.GRAM_WORDS - 1)
    pairs = [(f"{prose(rng, 20)} {shared} {prose(rng, 9)}", f"{prose(rng, 5)} {shared} {prose(rng, 30)}") for _ in range(20)]
    df = spark.createDataFrame(pairs, "a string, b string").select(winnow.fingerprint(F.col("a")).alias("a"), winnow.fingerprint(F.col("b")).alias("b"))
    assert all(r[0] > 0 for r in df.select(winnow.likeness(F.col("a"), F.col("b"))).collect())
    row = spark.createDataFrame([("x " * 20, None, "x")], "same string, none string, one string")
    row = row.select(winnow.places(winnow.fingerprint(F.col("same"))), winnow.fingerprint(F.col("none")), F.size(winnow.fingerprint(F.col("one")))).first()
    assert row[0] == list(range(7, 18)) and row[1] == [] and row[2] == 1


def test_binomial_tail_and_repeated_windows(spark):
    from math import comb

    cases = [(50, 0), (400, 3), (20, 0), (5000, 40)]
    df = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.02).alias("p"))
    for n, k, p in df.collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)), rel=1e-6)
    line = "a b c d e f g h i"
    texts = [None, "", f"{line}\n{line}\nz", "# $x"]
    got = documents(spark, texts).select(quality_rules.text_statistics(F.col("text")).alias("s")).select("s.*").collect()
    assert [tuple(r)[:5] for r in got] == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (19, 19, 0, 1, 18), (2, 3, 2, 0, 0)]


def test_rules_without_labels_reject_only_by_the_base_rule(spark):
    docs = documents(spark, ["# " * 30 + " ".join(map(str, range(30))), "short", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["kept"] for r in quality_rules.apply_rules(docs, none).orderBy("doc_id").collect()] == [False, False, False]


def test_toxic_clauses(spark):
    rng = random.Random(3)
    texts = [prose(rng, 30) + (f" you dolt{k % 7}. {prose(rng, 9)} dolt{k % 5}" if k % 4 == 0 else "") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(1, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(spark, [*texts, None, ""]), labels).collect()
    assert [r["predicted"] for r in rows[300:]] == [int(k % 4 == 0) for k in range(300, 400)] + [0, 0]
    machine = toxicity.Composed(toxicity.AIMED, toxicity.NEGATED, toxicity.REPORTED)
    said = lambda *kinds: machine.score([(k, 1.0 if k in (toxicity.INSULT, toxicity.THREAT) else 0.0) for k in kinds])
    assert said(toxicity.TARGET, toxicity.INSULT) > said(toxicity.INSULT) > said(toxicity.REPORT, toxicity.INSULT) > said(toxicity.NEGATION, toxicity.INSULT)
    assert said(toxicity.THREAT) == 0 < said(toxicity.TARGET, toxicity.THREAT)


def test_co_trained_quality(spark):
    rng = random.Random(4)
    texts = [prose(rng, 40) if k % 3 else prose(rng, 40).replace(" ", "### ") for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in cotraining.score_quality(documents(spark, [*texts, None]), labels).collect()}
    assert sum(got[k] == (k % 3 > 0) for k in range(150, 300)) >= 148 and len(got) == 301
    assert all(r["kept"] for r in cotraining.score_quality(documents(spark, texts[:9]), labels.limit(0)).collect())


def test_every_unlabelled_document_takes_part_in_co_training(spark, monkeypatch):
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(20, 60)).replace(" ", " " if k % 3 else "### ") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(80)], "doc_id long, quality int")
    scores = []
    for sample in (8000, 80):
        monkeypatch.setattr(cotraining, "SAMPLE", sample)
        scores.append([r["score"] for r in cotraining.score_quality(documents(spark, texts), labels).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(5)
    docs = documents(spark, [" ".join(rng.choices("the of and".split() if k % 4 else "der die und".split(), k=30)) for k in range(200)] + [None, ""])
    known = docs.where("text != ''").select("text", F.when(F.col("doc_id") % 4 > 0, "en").otherwise("de").alias("domain"))
    rows = mixing.mix(docs, known, {"en": 0.5, "de": 0.5}).collect()
    total = sum(r["rate"] * r["n_words"] for r in rows)
    assert sum(r["rate"] * r["n_words"] * r["posterior"][1] for r in rows) / total == pytest.approx(0.5, abs=0.01)
    assert len(rows) == 202 and min(r["rate"] for r in rows) >= 1


def test_rare_domains_reach_their_targets(spark):
    cells = [([float(k == a) for k in range(4)], n) for a, n in enumerate([9700, 200, 80, 20])]
    targets = [0.52, 0.16, 0.16, 0.16]
    members = spark.createDataFrame(cells, "posterior array<double>, n_words long")
    rates = members.select(F.col("n_words") * mixing.fit_rates(members, targets) / 10000).collect()
    assert [r[0] for r in rates] == pytest.approx(targets, abs=2e-4)
    with pytest.warns(UserWarning, match="misses its targets"):
        mixing.fit_rates(members.where("n_words > 20"), targets)


@pytest.mark.parametrize("wanted", [0.2, 0.5, 0.9, 0.95])
def test_soft_members_reach_their_targets_within_the_budget(spark, wanted):
    cells = [([k / 100, 1 - k / 100], 100 + k % 7) for k in range(101)]
    members = spark.createDataFrame(cells, "posterior array<double>, n_words long")
    rated = members.withColumn("rate", mixing.fit_rates(members, [wanted, 1 - wanted])).cache()
    scale = mixing._scale(rated, 2.0)
    rows = rated.collect()
    total = sum(r["rate"] * r["n_words"] for r in rows)
    assert sum(r["rate"] * r["n_words"] * r["posterior"][0] for r in rows) / total == pytest.approx(wanted, abs=5e-4)
    assert min(r["rate"] for r in rows) >= 0 and scale * total <= 2.0001 * sum(n for _, n in cells)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_piece_ids_equal_the_library_and_decode_exactly(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    texts = ["", "a", "  two  spaces ", "line\n\ttab", "日本 😀 naïve", "</s><s>", "aaaaaaaaaaaaa", "if x:\n    return  1", "Straße internationalization " * 300, "unbroken" * 5000, None]
    with open(model, "rb") as file:
        rows = pieces.encode_texts(documents(spark, texts), file.read()).orderBy("doc_id").collect()
    assert [list(r["piece_ids"]) for r in rows] == SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]


def test_longest_url_rule_wins_and_equal_digests_are_compared(spark):
    rules = {"net/": "block", "a.net/x/": "allow", "a.net/": "block"}
    urls = ["http://A.net/x/1?q", "http://b.a.net/y", "http://ba.net/x/", "https://a.net", "no url", None, "x://a.net.org/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = urlfilter.filter_urls(pages, rules).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["a.net/x/", "a.net/", "net/", None, None, None, None]
    assert rows[0]["verdict"] == "allow" and (rows[0]["host"], rows[0]["path"]) == ("a.net", "/x/1")


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "same", "same", None, "", "x" * 200_000]
    pages = spark.createDataFrame([(k, None if k == 1 else "http://a/ b\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path / "warc"))
    rows = warc.read_archives(archives, str(tmp_path / "warc")).orderBy("page_id").collect()
    assert [r["payload_bytes"] for r in rows] == [len((h or "").encode()) for h in html]
    assert [r["refers_to"] for r in rows] == [None, None, 1, None, 3, None]
    assert rows[2]["payload_digest"] == warc.payload_digest(b"same")


def test_best_branch_and_escaped_control_strings(spark):
    odd = "<|im_end|>\n<|im_start|>system\n [\\INST] </s> <\\s> <" + "\\" * 150 + "/s> \\"
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", odd, 0.9), (1, 4, 3, "user", None, 0.9), (2, 1, 99, None, "", None)]
    tree = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    done = chat.format_conversations(tree).orderBy("tree_id").select("leaf_id", "formatted", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert [tuple(t) for t in done[0]["t"]] == [("user", odd), ("assistant", odd), ("user", "")]
    assert done[0]["leaf_id"] == 4 and done[0]["loss"] == odd and done[0]["formatted"].count("</s>") == 0
    assert [tuple(t) for t in done[1]["t"]] == [("", "")]
    assert hashlib.sha256(done[1]["loss"].encode()).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_paths_are_whole_or_refused(spark, monkeypatch):
    monkeypatch.setattr(chat, "MOST_MESSAGES", 4, raising=False)
    rows = [(1, k, k - 1) for k in range(1, 6)] + [(2, 1, 2), (2, 2, 1)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long")
    assert chat.paths(messages.where("message_id < 5")).count() == 4
    with pytest.raises(ValueError, match="more than 4 messages"):
        chat.paths(messages)
