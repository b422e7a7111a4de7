"""Toxicity of documents: clauses matched by a weighted grammar whose insults are learned from labels."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.grammar import AIMED, INSULT, NEGATED, NEGATION, OTHER, REPORT, REPORTED, TARGET, THREAT, Composed
from candleforge.llm.tables import read_table, stored

#: At most about this many labelled documents of each class are used to learn.
SAMPLE = 6000
#: At most this many word beginnings are kept as insults.
STEMS = 4000
#: A beginning is kept if its log odds of toxic to clean reach this, and its likelihood ratio rules out chance among
#: millions of beginnings.
MIN_ODDS, MIN_GAIN = 2.5, 24
THREAT_WEIGHT = 6.0
STEM_LETTERS = range(3, 10)
#: Words that a task remembers, and how long they may be: the first ones, among them nearly all frequent ones.
REMEMBERED, SHORT = 150_000, 64

#: Closed word classes in English, German, French and Spanish.
CLASSES = {
    TARGET: "you your yourself u he she they him her them du dich dir ihr euch er sie tu toi vous il elle ils tú te usted ustedes él ella",
    NEGATION: "not no never isn't aren't wasn't nicht kein keine nie pas jamais aucun nunca ningún jamás",
    REPORT: "said says say called calls wrote quoted claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
    THREAT: "kill hurt destroy stab shoot strangle töten umbringen schlagen tuer frapper étrangler matar golpear apuñalar",
}
KINDS = {word: kind for kind, words in CLASSES.items() for word in words.split()}
PLAIN_WORD = OTHER, 0.0
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[^.,;:!?\n]+")


def stems(word: str) -> list[str]:
    """The beginnings of a word that may mark an insult, and the whole word."""
    return [word + "$", *(word[:k] for k in STEM_LETTERS if k <= len(word))]


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem the toxic and clean documents that hold it, and a 64-bit sketch of the words before it in toxic ones."""
    for batch in batches:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            before: dict[str, int] = {}
            last = ""
            for word in WORD.findall((text.as_py() or "").lower()):
                before[word] = before.get(word, 0) | 1 << (sum(map(ord, last)) * 31 + len(last)) % 63
                last = word
            seen: dict[str, int] = {}
            for word, mask in before.items():
                for stem in stems(word):
                    seen[stem] = seen.get(stem, 0) | mask
            for stem, mask in seen.items():
                row = counts[stem]
                row[0 if toxic else 1] += 1
                row[2] |= mask if toxic else 0
        yield pa.record_batch([pa.array(list(column)) for column in zip(*((stem, *row) for stem, row in counts.items()), strict=True)] or [[]] * 4, ["stem", "toxic", "clean", "before"])


def learn_insults(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Weights of word beginnings that mark toxic documents, and the score from which a document counts as toxic.

    ``labels`` (doc_id, toxic): null labels don't count, a document with several labels is toxic if one says so. A
    beginning must follow several different words, so that copies of one toxic text don't make all its words insults.
    Without toxic or without clean labels there are no weights.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = dict(marked.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return {}, 1.0
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE / sizes[1])).otherwise(min(1.0, SAMPLE / sizes[0]))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")

    n = dict(chosen.groupBy("toxic").count().collect())
    n1, n0 = n.get(1, 0), n.get(0, 0)
    counts = sample.mapInArrow(_stem_counts, "stem string, toxic long, clean long, before long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"), F.bit_count(F.bit_or("before")).alias("contexts"))
    odds = F.log((F.col("a") + 0.5) / (n1 + 1)) - F.log((F.col("b") + 0.5) / (n0 + 1))
    mean = (F.col("a") + F.col("b")) * (n1 / max(1, n1 + n0))
    gain = 2 * (F.col("a") * F.log(F.col("a") / mean) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (F.col("a") + F.col("b") - mean))).otherwise(0.0))
    strong = counts.where((F.col("a") >= 3) & (F.col("contexts") >= F.least(0.25 * F.col("a"), F.lit(8))) & (F.col("contexts") >= 3))
    strong = strong.select("stem", odds.alias("odds"), gain.alias("gain")).where(f"odds > {MIN_ODDS} and gain > {MIN_GAIN}")
    weights = {r.stem: r.odds for r in strong.orderBy(F.desc("gain"), "stem").limit(STEMS).collect()}

    scores = sample.select(F.round(toxicity_scorer(weights)("text"), 1).alias("score"), "toxic").groupBy("score", "toxic").count()
    return weights, _cutoff([tuple(r) for r in scores.collect()])


def _cutoff(rows: list[tuple[float, int, int]]) -> float:
    """Between the two neighbouring scores that part toxic from clean documents best."""
    total = {kind: sum(n for _, k, n in rows if k == kind) or 1 for kind in (0, 1)}
    values = sorted({score for score, _, _ in rows})
    best, cut, above = -1.0, 1.0, {0: 0, 1: 0}
    for k in range(len(values) - 1, 0, -1):
        for score, kind, n in rows:
            if score == values[k]:
                above[kind] += n
        if (gain := above[1] / total[1] - above[0] / total[0]) > best:
            best, cut = gain, (values[k] + values[k - 1]) / 2
    return max(cut, 0.1)


def toxicity_scorer(weights: dict[str, float]) -> Callable:
    """A column function: the summed scores of a text's clauses, 0 for null and empty texts."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = Composed(AIMED, NEGATED, REPORTED)
        words = _Words(weights)
        for texts in batches:
            yield pa.array([_score((text.as_py() or "").lower(), words, machine) for text in texts], pa.float64())

    return score


class _Words(dict):
    """The class and own weight of each word, looked up once."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, float]:
        own = max((self.weights.get(stem, 0.0) for stem in stems(word)), default=0.0)
        kind = INSULT if own else KINDS.get(word, OTHER)
        found = PLAIN_WORD if kind == OTHER else (kind, THREAT_WEIGHT if kind == THREAT else own)
        if len(self) < REMEMBERED and len(word) <= SHORT:
            self[word] = found
        return found


def _score(text: str, words: _Words, machine: Composed) -> float:
    if not any(words[word][1] for word in set(WORD.findall(text))):
        return 0.0
    return math.fsum(machine.score([words[word] for word in WORD.findall(clause)]) for clause in CLAUSE.findall(text))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5), learned from ``labels`` (doc_id, toxic).

    Null and empty texts score 0. Only the text is scored; every row is kept.
    """
    weights, cutoff = learn_insults(docs, labels)
    total = toxicity_scorer(weights)(F.col("text"))
    scored = docs.withColumn("score", total).withColumn("score", F.col("score") / (F.col("score") + cutoff))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def is_held_out() -> Column:
    """Documents whose labels are never learned from: a fifth, by a checksum of the doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def judge_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return score_toxicity(docs, labels).select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those predicted to be toxic; learns from the labels that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    weights, cutoff = learn_insults(docs, labels)
    return docs.where(toxicity_scorer(weights)("text") < cutoff)
