"""Mixing documents to target shares of domains, where each document may belong to several domains in part.

A classifier learned from labelled documents gives every document a probability for each domain. Projected gradient
descent then finds nonnegative rates, one per document, with which the expected number of words of each domain has the
wanted share.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.columns import let, words
from candleforge.llm.tables import read_table, small_side, stored

#: At most about this many labelled documents teach the classifier.
SAMPLE = 5000
#: Words per domain that tell it from the others.
MARKERS = 60
#: Wanted shares of words in the mixture, by language.
TARGETS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16}
TOLERANCE, MOST_STEPS = 1e-4, 60
#: The mixture has at most so many times the words of the documents.
BUDGET = 2.0


def _vector(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def learn_domains(labelled: DataFrame, domains: list[str]) -> Column | None:
    """A column function's body: the probabilities of ``domains`` for the array column ``distinct_words``.

    ``labelled`` has text and domain. Per domain, the words that most raise its odds are its markers; how often
    documents of each domain hold markers of each gives the probabilities (naive Bayes).
    """
    sample = labelled.where(F.col("domain").isin(domains)).select("domain", F.array_distinct(words(F.col("text"))).alias("w"))
    sizes = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    if len(sizes) < len(domains):
        return None
    counts = [F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    seen = sample.select("domain", F.explode("w").alias("word")).groupBy("word").agg(*counts, F.count("*").alias("n"))
    marks = []
    for k, d in enumerate(domains):
        others = sum(sizes.values()) - sizes[d]
        inside = F.col(f"n{k}") / sizes[d]
        lift = inside * F.log((inside + 1e-3) / ((F.col("n") - F.col(f"n{k}")) / max(1, others) + 1e-3))
        top = seen.select("word", lift.alias("lift")).where("lift > 0.01").orderBy(F.desc("lift"), "word").limit(MARKERS)
        marks.append([r.word for r in top.collect()])

    def hits(distinct: Column) -> Column:
        return F.array(*[F.size(F.array_intersect(distinct, F.array(*map(F.lit, m)))).cast("double") for m in marks])

    held = sample.select("domain", hits(F.col("w")).alias("h")).groupBy("domain").agg(*[F.sum(F.col("h")[k]).alias(f"h{k}") for k in range(len(marks))])
    table = {r.domain: [r[f"h{k}"] + 1.0 for k in range(len(marks))] for r in held.collect()}
    chances = {d: [F.log(F.lit(x / sum(table[d]))) for x in table[d]] for d in domains}
    total = sum(sizes.values())

    def probabilities(h: Column) -> Column:
        logs = F.array(*[F.log(F.lit(sizes[d] / total)) + _dot(h, F.array(*chances[d])) for d in domains])
        shares = let(logs, lambda x: let(F.array_max(x), lambda m: F.transform(x, lambda v: F.exp(v - m))))
        return let(shares, lambda s: let(_dot(s, F.transform(s, lambda v: F.lit(1.0))), lambda t: F.transform(s, lambda v: v / t)))

    return let(hits(F.col("distinct_words")), probabilities)


def _rate(steps: list[list[float]]) -> Column:
    """The rate after all gradient steps: each lowers it by the step's mean over the row's domains, down to 0."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*map(_vector, steps))
    return F.aggregate(history, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - _dot(F.col("posterior"), g)))


def fit_rates(members: DataFrame, targets: list[float]) -> Column:
    """The rate of a row of ``members`` (posterior array<double>, n_words), least squares by projected gradients.

    Rows with equal probabilities always have equal rates, so the steps run over one row per distinct vector. A step is
    scaled by the curvature over the rows whose rate isn't 0: without rates that reach 0, one step meets all targets.
    The mean rate by words is 1. A warning names the gaps that remain if the targets can't be reached, as when no
    document belongs to a domain.
    """
    cells = stored(members.groupBy("posterior").agg(F.sum("n_words").cast("double").alias("mass")), "cells")
    total = cells.agg(F.sum("mass")).first()[0]
    if not total:
        return F.lit(1.0)
    k = range(len(targets))
    share = [F.col("mass") * F.col("posterior")[a] / total for a in k]

    def state(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """How far each domain is above its target, and the curvature."""
        rated = cells.withColumn("rate", _rate(steps))
        open_ = (F.col("rate") > 0).cast("double")
        sums = [F.sum(share[a] * F.col("rate")) for a in k] + [F.sum(share[a] * F.col("posterior")[b] * open_) for a in k for b in k]
        found = np.array(rated.agg(*sums).first(), float)
        return found[: len(k)] - targets, found[len(k) :].reshape(len(k), len(k))

    steps: list[list[float]] = []
    (gap, curve), scale = state(steps), 1.0
    for _ in range(MOST_STEPS):
        if np.abs(gap).max() < TOLERANCE or scale < 1e-3:
            break
        step = scale * np.linalg.lstsq(curve, gap, rcond=1e-9)[0]
        tried = [*steps, step.tolist()]
        found, bent = state(tried)
        if found @ found < gap @ gap:
            steps, gap, curve, scale = tried, found, bent, min(1.0, 2 * scale)
        else:
            scale /= 2
    if np.abs(gap).max() >= TOLERANCE:
        warnings.warn(f"the mixture misses its targets by {gap.round(4).tolist()}", stacklevel=2)
    return _rate(steps)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], budget: float = BUDGET) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, posterior (per domain, in the order of ``targets``), rate, copies.

    ``labelled`` (text, domain) teaches the domains. Rates are scaled so that the smallest positive one is 1: the mixture
    repeats scarce domains and loses no document, unless its domains aren't wanted at all. If that took more than
    ``budget`` times the words of ``docs``, rates are scaled to this budget instead, and some documents of plentiful
    domains stay out. ``copies`` is the rate, rounded up or down by a hash of the doc_id so that it is right on average. If a domain has no labelled document, all
    rates are 1. Null and empty texts have no words and don't count towards the shares.
    """
    total = sum(targets.values())
    chances = learn_domains(labelled, list(targets))
    w = words(F.col("text"))
    if chances is None:
        even = _vector([t / total for t in targets.values()])
        return docs.select("doc_id", F.size(w).cast("long").alias("n_words"), even.alias("posterior"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = docs.select("doc_id", let(w, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.array_distinct(x).alias("d"))).alias("w"))
    members = members.select("doc_id", F.col("w.n").alias("n_words"), F.col("w.d").alias("distinct_words"))
    members = stored(members.select("doc_id", "n_words", F.transform(chances, lambda p: F.round(p, 2)).alias("posterior")), "posteriors")
    rated = members.withColumn("rate", fit_rates(members, [t / total for t in targets.values()]))
    rated = rated.withColumn("rate", F.col("rate") * _scale(rated, budget))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def _scale(rated: DataFrame, budget: float) -> float:
    """What makes the smallest positive rate 1, or less if the words times their rates would exceed the budget."""
    found = rated.where("rate > 0 and n_words > 0").agg(F.min("rate"), F.sum(F.col("rate") * F.col("n_words"))).first()
    words_ = rated.agg(F.sum("n_words")).first()[0]
    return min(1 / found[0], budget * words_ / found[1]) if found[0] else 1.0


def _languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with their language as domain; about ``SAMPLE`` of them."""
    ids = labels.where("doc_id is not null").select("doc_id").distinct()
    share = int(1_000_000 * min(1.0, SAMPLE / max(1, ids.count())))
    ids = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return stored(docs.select("doc_id", "text", F.col("lang").alias("domain")).join(F.broadcast(ids), "doc_id"), "labelled")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mixture with the wanted shares of languages."""
    docs = read_table(spark, data_dir, "documents")
    return mix(docs, _languages(docs, read_table(spark, data_dir, "labels")), TARGETS)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it; rows that share a doc_id all follow the largest number."""
    copies = mix(docs, _languages(docs, read_table(spark, data_dir, "labels")), TARGETS)
    changed = stored(copies.groupBy("doc_id").agg(F.max("copies").alias("__copies")).where("__copies != 1"), "copies")
    counted = docs.join(small_side(changed, changed.count()), "doc_id", "left")
    times = F.array_repeat(F.lit(1), F.coalesce("__copies", F.lit(1)))
    return counted.withColumn("__copy", F.explode(times)).select(*docs.columns)
