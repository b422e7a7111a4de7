"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Every word's edits are looked up in Bloom filters of the vocabulary, one for each word length, that all tasks hold. Only
edits that may be words are shuffled, to a join with the vocabulary that removes false finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleforge.llm.bloom import Bloom, build_bloom
from candleforge.llm.shingles import mixed
from candleforge.llm.tables import stored

#: Latin letters, as they stand in the texts of European languages.
LETTERS = r"([A-Za-zÀ-ÿ]+)"
#: Letters of words looked at together.
CHUNK = 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text, with only A-Z in lower case; none for null."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(1))
    return F.transform(runs, lambda run: F.translate(run, capitals, capitals.lower()))


def _powers(n: int) -> np.ndarray:
    """Odd weights of the places of a word, each a multiple of the one before."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, STEP)))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, code points as a matrix) of words of equal length, about ``CHUNK`` letters at a time."""
    text = words.to_pylist()
    lengths = np.array([*map(len, text)], np.int64)
    for n in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == n)
        for part in np.array_split(rows, -(-len(rows) * n // CHUNK)):
            if len(part):
                letters = np.frombuffer("".join(text[k] for k in part).encode("utf-32-le"), np.uint32)
                yield part, letters.reshape(-1, n).astype(np.uint64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The length and key of each word."""
    for batch in batches:
        for _, letters in _by_length(batch.column(0)):
            key = mixed(letters @ _powers(letters.shape[1])[:-1])
            yield pa.record_batch([pa.array(np.full(len(key), letters.shape[1], np.int32)), pa.array(key.view(np.int64))], ["shard", "key"])


def _edits(letters: np.ndarray, alphabet: np.ndarray, bloom: Bloom) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(word, place, new letter or -1 for none) of the edits that may be words.

    Each pair of near words is found from one side: from the longer one, or from the one with the smaller letter.
    """
    n = letters.shape[1]
    powers = _powers(n)
    terms = letters * powers[:-1]
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    if n > 1:
        moved = np.zeros_like(terms)
        moved[:, 1:] = letters[:, 1:] * powers[: n - 1]
        without = np.cumsum(terms, axis=1) - terms + moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1)
        # Of equal letters in a row, only the last is left out.
        last = np.append(letters[:, 1:] != letters[:, :-1], np.ones((len(letters), 1), bool), axis=1)
        yield *np.nonzero(last & bloom.has(mixed(without), n - 1)), -1
    for letter in alphabet.tolist():
        smaller = letters < letter
        changed = whole + (np.uint64(letter) - letters) * powers[:-1]
        row, at = np.nonzero(smaller)
        hit = bloom.has(mixed(changed[row, at]), n)
        yield row[hit], at[hit], letter


def group_variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """Per row of ``counts`` (word, n; words are distinct): word, form, root, n, n_near, form_n.

    Two words are near if one letter, inserted, deleted or replaced, turns one into the other. A word's ``form`` is its
    near word of largest n (ties: the smallest), if that is at least ``ratio`` times its own n, else null; ``root`` is
    where following the forms ends. Null and empty words are left out. No number of near words is too large.
    """
    spark = counts.sparkSession
    words = stored(counts.where("word != ''").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    bloom = spark.sparkContext.broadcast(build_bloom(words.select("word").mapInArrow(_keys, "shard int, key long")))
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect()), np.uint64)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for rows, matrix in _by_length(batch.column(0)):
                for row, at, letter in _edits(matrix, alphabet, bloom.value):
                    if len(row):
                        found = [text[k] for k in rows[row]]
                        new = "" if letter < 0 else chr(letter)
                        edits = [w[:k] + new + w[k + 1 :] for w, k in zip(found, at.tolist(), strict=True)]
                        yield pa.record_batch([pa.array(found, pa.string()), pa.array(n[rows[row]]), pa.array(edits, pa.string())], ["word", "n", "near"])

    edits = words.repartition("word").mapInArrow(candidates, "word string, n long, near string")
    pairs = stored(edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near-words")
    both = pairs.select("word", "n", "near", "near_n").union(pairs.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    known = known.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"))
    known = stored(known, "forms")
    roots = _roots(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where following the forms ends, by jumps that double their reach; each form is more frequent, so all paths end."""
    found = forms.withColumnRenamed("form", "root")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def frequent_words(occurrences: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """(word, n) of the words of at least ``letters`` letters that occur ``least`` times in ``occurrences`` (word)."""
    long_enough = occurrences.where(F.length("word") >= letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
