"""A quality classifier of two views that train each other: the text itself, and the metadata of its page.

Each view is a logistic regression. Over some rounds, each labels the unlabelled documents that it is surest of for the
other. All unlabelled documents take part: the regressions need only sums over them, which Spark adds up. Held-out labels
then calibrate and combine both views, and every document is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.tables import read_table, small_side, stored, without

#: At most about this many labelled documents are used to learn; only their numbers are fetched.
SAMPLE = 8000
ROUNDS = 3
#: The share of unlabelled documents that a view may label in a round, and how sure it must be.
SHARE, SURE = 0.1, 0.95
#: Log odds are at most this far from 0, and how sure a view is counts in steps of a hundredth.
MOST_ODDS, GRADES = 30, 100
SYMBOLS = str.maketrans("", "", "#*$%&|<>")
TEXT_FEATURES = ("symbols", "repeated", "stutter", "lines", "shouts", "capitals", "letters", "words")
#: Sources and languages fall into this many buckets each.
BUCKETS = 16


def text_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The numbers of the text view, per text; null texts count as empty."""
    for batch in texts:
        yield pa.array([_features(text.as_py() or "") for text in batch], pa.list_(pa.float64()))


def _features(text: str) -> list[float]:
    words = text.split()
    n = max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    repeated = 1 - len(set(zip(words, words[1:], words[2:], strict=False))) / max(1, len(words) - 2)
    stutter = sum(map(str.__eq__, words, words[1:])) / n
    symbols = (len(text) - len(text.translate(SYMBOLS))) / n
    return [
        min(symbols, 3.0),
        max(0.0, repeated) if len(words) > 2 else 0.0,
        stutter,
        1 - len(set(lines)) / max(1, len(lines)) if lines else 0.0,
        min(text.count("!") / n, 3.0),
        sum(map(str.isupper, words)) / n,
        min(len(text) / n, 30.0) / 10,
        float(np.log1p(len(words))) / 5,
    ]


def page_features() -> Column:
    """The numbers of the metadata view: length, and one bucket each for the source and the language."""
    length = F.log1p(F.greatest(F.coalesce(F.col("n_chars"), F.lit(0)), F.lit(0)).cast("double")) / 5
    in_bucket = [(F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(BUCKETS)) == k).cast("double") for c in ("source", "lang") for k in range(BUCKETS)]
    return F.array(length, *in_bucket)


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -MOST_ODDS, MOST_ODDS)


def _slopes(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The gradient of the log likelihood at weights ``w``, followed by the rows of its negated Hessian."""
    p = 1 / (1 + np.exp(-_logit(x, w)))
    x = np.column_stack([x, np.ones(len(x))])
    return np.append(x.T @ (y - p), (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x)


def _fit(slopes: Callable[[list[np.ndarray]], list[np.ndarray]], weights: list[np.ndarray], ridge: float = 1.0) -> list[np.ndarray]:
    """Logistic regressions with an intercept (last) by Newton's method, from the summed ``slopes`` at given weights."""
    for _ in range(25):
        steps = []
        for w, found in zip(weights, slopes(weights), strict=True):
            penalty = np.diag([ridge] * (len(w) - 1) + [1e-6])
            steps.append(np.linalg.solve(found[len(w) :].reshape(len(w), -1) + penalty, found[: len(w)] - penalty @ w))
        weights = [w + np.clip(step, -5, 5) for w, step in zip(weights, steps, strict=True)]
        if max(np.abs(step).max() for step in steps) < 1e-6:
            break
    return weights


def _grades(odds: np.ndarray) -> np.ndarray:
    return np.floor(np.abs(odds) * GRADES).astype(np.int64)


def _said(x: np.ndarray, rounds: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """What a view labelled each row in the first of its ``rounds`` (weights, least grade) that was sure, else -1."""
    label = np.full(len(x), -1.0)
    for w, least in rounds:
        odds = _logit(x, w)
        fresh = (label < 0) & (_grades(odds) >= least)
        label[fresh] = odds[fresh] > 0
    return label


def _total(rows: DataFrame, measure: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum over all ``rows`` (text_view, page_view) of a vector that ``measure`` finds for a batch of them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = measure([c.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for c in batch.columns])
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.astype(float))], ["at", "total"])

    parts = rows.select("text_view", "page_view").mapInArrow(sums, "at int, total double")
    return np.array([r.total for r in sorted(parts.groupBy("at").agg(F.sum("total").alias("total")).collect())])


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, worth: float, free: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the text view, the page view and their combination.

    ``text``, ``page`` and ``label`` are a sample of the labelled rows, each of which stands for ``worth`` of them;
    ``free`` (text_view, page_view) are all unlabelled rows.
    """
    views = [text, page]
    held = np.arange(len(label)) % 4 == 0
    y = label.astype(float)

    def known(weights: list[np.ndarray]) -> list[np.ndarray]:
        return [worth * _slopes(x[~held], y[~held], w) for x, w in zip(views, weights, strict=True)]

    models = _fit(known, [np.zeros(x.shape[1] + 1) for x in views])
    rounds: list[list[tuple[np.ndarray, int]]] = [[], []]
    n_grades = MOST_ODDS * GRADES + 1
    for _ in range(ROUNDS):
        now = models
        counts = _total(free, lambda xs, now=now: np.concatenate([np.bincount(_grades(_logit(x, w)), minlength=n_grades) for x, w in zip(xs, now, strict=True)]))
        if not len(counts):
            break
        for k, n in enumerate(np.split(counts, 2)):
            surest = int(np.flatnonzero(np.cumsum(n[::-1])[::-1] >= SHARE * n.sum())[-1])
            rounds[k].append((models[k], max(surest, int(np.ceil(np.log(SURE / (1 - SURE)) * GRADES)))))

        def slopes(weights: list[np.ndarray]) -> list[np.ndarray]:
            def of_labelled(xs: list[np.ndarray]) -> np.ndarray:
                said = [_said(x, told) for x, told in zip(xs, rounds, strict=True)]
                return np.concatenate([_slopes(x[by >= 0], by[by >= 0], w) for x, by, w in zip(xs, said[::-1], weights, strict=True)])

            mine = known(weights)
            return [a + b for a, b in zip(mine, np.split(_total(free, of_labelled), [len(mine[0])]), strict=True)]

        models = _fit(slopes, models)
    both = np.column_stack([_logit(x[held], m) for x, m in zip(views, models, strict=True)])
    return *models, _fit(lambda w: [_slopes(both, y[held], w[0])], [np.zeros(3)], ridge=0.1)[0]


def _linear(features: str, w: np.ndarray) -> Column:
    """The weighted sum of an array column, within ±30."""
    total = F.lit(float(w[-1]))
    for k, weight in enumerate(w[:-1]):
        total += F.col(features)[k] * float(weight)
    return F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang, source, n_chars): doc_id, text_score, page_score, score and kept.

    Scores are probabilities of good quality; ``kept`` is true from 0.5. ``labels`` (doc_id, quality): null labels don't
    count, a document with several is good if one says so. Without labels of both kinds all scores are 1. Null texts
    and metadata count as empty.
    """
    numbers = F.arrow_udf(text_features, "array<double>")
    rows = stored(docs.select("doc_id", numbers("text").alias("text_view"), page_features().alias("page_view")), "views")
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    counts = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return rows.select("doc_id", *[F.lit(1.0).alias(c) for c in ("text_score", "page_score", "score")], F.lit(True).alias("kept"))

    labelled = sum(counts.values())
    share = min(1.0, SAMPLE / labelled)
    marked = small_side(marked, labelled)
    sample = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = rows.join(sample, "doc_id").toPandas().sort_values("doc_id")
    views = [np.array(chosen[c].tolist(), dtype=float) for c in ("text_view", "page_view")]
    free = stored(rows.join(marked, "doc_id", "left_anti").select("text_view", "page_view"), "unlabelled")
    text, page, both = co_train(*views, chosen["label"].to_numpy(), 1 / share, free)

    scored = rows.select("doc_id", _linear("text_view", text).alias("a"), _linear("page_view", page).alias("b"))
    total = F.col("a") * float(both[0]) + F.col("b") * float(both[1]) + float(both[2])
    odds = [F.col("a"), F.col("b"), total]
    scores = [(1 / (1 + F.exp(-x))).alias(c) for x, c in zip(odds, ("text_score", "page_score", "score"), strict=True)]
    return scored.select("doc_id", *scores).withColumn("kept", F.col("score") >= 0.5)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those judged to be of bad quality."""
    return without(docs, score_quality(docs, read_table(spark, data_dir, "labels")).where("not kept"))
