"""Quality rules whose cutoffs are chosen at a controlled risk.

Per stratum and rule, every cutoff of a fixed list is tested on the labelled good documents: the exact binomial
probability of so few rejections, if the true rate of false rejection were at the limit, must be small enough. The
allowed risk is divided by the number of strata and rules, and the cutoffs of a rule are tested in a fixed order from
lenient to strict until one fails, so that all choices together hold at the stated confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.columns import first, gram_hashes, let, shifted, words
from candleforge.llm.tables import read_table, stored

REPEAT_WINDOW = 8
#: How many rejected bad documents outweigh a rejected good one.
FALSE_COST = 10
#: Each rule's value per document, and its cutoffs from lenient to strict: a document above the cutoff is rejected.
RULES = {
    "symbols": ("n_symbols / n_words", (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1)),
    "stutter": ("n_stutter / n_words", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "repeats": ("n_repeat_words / n_words", (0.3, 0.25, 0.2, 0.15, 0.1)),
}


def text_statistics(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_stutter; all 0 for null."""
    text = F.coalesce(text, F.lit(""))

    def of_words(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        return let(
            hashes,
            lambda h: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                _repeated_lines(text).cast("long").alias("n_dup_lines"),
                _repeated_words(h).cast("long").alias("n_repeat_words"),
                F.size(F.filter(F.zip_with(h, shifted(h, 1), lambda a, b: a == b), lambda same: same)).cast("long").alias("n_stutter"),
            ),
        )

    return let(words(text), of_words)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of 8 words that the text holds twice or more."""
    grams = first(gram_hashes(hashes, REPEAT_WINDOW), F.size(hashes) - (REPEAT_WINDOW - 1))

    def covered(g: Column) -> Column:
        by_hash = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(by_hash, lambda s: F.zip_with(s, shifted(s, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
        at = F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
        steps = let(at, lambda p: F.zip_with(p, shifted(p, 1), lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(grams, lambda g: F.when(F.size(g) == F.size(F.array_distinct(g)), 0).otherwise(covered(g)))


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n * p, else 1: the terms are summed from the largest down."""
    largest = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.sequence(F.lit(0).cast("long"), F.least(k, (40 * F.sqrt(n * p) + 50).cast("long")))
    start = F.struct(F.lit(0.0).alias("total"), largest.alias("term"))
    odds = (1 - p) / p

    def add(s: Column, i: Column) -> Column:
        return F.struct((s["total"] + s["term"]).alias("total"), (s["term"] * (k - i) / (n - k + i + 1) * odds).alias("term"))

    return F.when(k < n * p, F.aggregate(steps, start, add, lambda s: s["total"])).otherwise(1.0)


def choose_cutoffs(stats: DataFrame, labels: DataFrame, max_false: float = 0.05, risk: float = 0.05) -> DataFrame:
    """stratum and ``cutoffs``, a map from rule to cutoff.

    In each stratum at most ``max_false`` of good documents are rejected by all rules together, with confidence
    1 - ``risk`` over all strata. Of the cutoffs that hold, the one with the best gain is taken: the bad documents that it
    rejects less ``FALSE_COST`` times the good ones. A stratum with too few labels has no cutoffs, and nothing is rejected there. ``labels`` (doc_id, quality):
    null labels don't count; a document with several labels is good if one is.
    """
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    seen = stats.join(marked, "doc_id").where("n_words > 0")
    cells = []
    for rule, (value, cutoffs) in RULES.items():
        for order, cutoff in enumerate(cutoffs):
            false = F.count_if(F.col("good") & (F.expr(value) > cutoff)).alias("false")
            cells.append(F.struct(F.lit(rule).alias("rule"), F.lit(order).alias("order"), F.lit(cutoff).alias("cutoff"), false, F.count_if(~F.col("good") & (F.expr(value) > cutoff)).alias("caught")))
    counted = seen.groupBy("stratum").agg(F.count_if(F.col("good")).alias("n"), F.array(*cells).alias("cells"))
    counted = stored(counted, "rejections")
    tested = counted.withColumn("strata", F.lit(max(1, counted.count())))
    tested = tested.select("stratum", "n", "strata", F.inline("cells"))
    tail = binomial_tail(F.col("n"), F.col("false"), max_false / len(RULES))
    tested = tested.withColumn("holds", tail <= risk / (F.col("strata") * len(RULES)))
    failed = F.coalesce(F.min(F.when(~F.col("holds"), F.col("order"))), F.lit(1 << 30))
    trials = F.collect_list(F.struct((F.col("caught") - FALSE_COST * F.col("false")).alias("gain"), (-F.col("order")).alias("lenient"), "cutoff"))
    best = tested.groupBy("stratum", "rule").agg(failed.alias("failed"), trials.alias("trials"))
    best = best.withColumn("best", F.array_max(F.filter("trials", lambda t: (-t["lenient"] < F.col("failed")) & (t["gain"] > 0))))
    return best.where("best is not null").groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "best.cutoff"))).alias("cutoffs"))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its statistics, base_failed (under 20 words, or over 30 % in repeated windows) and kept.

    Strata are languages, null included. Texts may be null or empty: all statistics are 0, and the base rule fails.
    Repeated rows are judged one by one.
    """
    stats = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text_statistics(F.col("text")).alias("s")).select("doc_id", "stratum", "s.*")
    stats = stored(stats, "statistics")
    judged = stats.join(choose_cutoffs(stats, labels), "stratum", "left")
    above = [F.coalesce(F.try_divide(*map(F.col, value.split(" / "))) > F.col("cutoffs")[rule], F.lit(False)) for rule, (value, _) in RULES.items()]
    judged = judged.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    kept = ~F.col("base_failed")
    for rejected in above:
        kept &= ~rejected
    return judged.withColumn("kept", kept).drop("stratum", "cutoffs")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rule and the risk-controlled rules."""
    return apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
