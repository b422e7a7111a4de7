"""Collocations: phrases whose words stand together far more often than apart, mined in the manner of Toivonen.

A sample proposes phrases. One pass over all texts counts these, and also the negative border: phrases that weren't
proposed although all their parts were. A border phrase that turns out frequent is a failure of the sample; further
passes count the failures and all longer phrases that they may open, until no pass finds any.

Proposed phrases are counted by their words. The border is counted by 64-bit hashes, which takes little room; equal
hashes can only make it look more frequent, and its frequent phrases are counted by their words in the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleforge.llm.bloom import Bloom, build_bloom
from candleforge.llm.shingles import from_planes, mixed, planes
from candleforge.llm.tables import read_table, stored

#: The share of documents in the sample; a phrase is proposed if it occurs there this often.
SAMPLED, PROPOSED = 1 / 16, 2
#: Bytes of texts that a task looks at together, and of a text that it splits at once.
CHUNK, SLICE = 1 << 23, 1 << 22
#: Border hashes that a task sums up at once.
HELD = 1 << 22
COUNTS = "lang string, phrase string, hash long, n long"
#: Counts packed for the task that sums them up. Names are a language (as in a URL) and its phrase, joined by line breaks;
#: the border has none.
PACKED = "part int, names binary, hashes binary, counts binary"
#: A-Z to lower case, marks that end a piece to full stops, tabs to spaces.
PLAIN = bytes(ord(".") if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pass:
    """What a pass over the texts looks for: ``wanted`` phrases, counted by their words, and the border around them.

    ``known`` are all phrases that passed for frequent so far. Without filters, all phrases count as border.
    """

    wanted: Bloom | None = None
    known: Bloom | None = None
    first: bool = True


def _slices(text: bytes) -> Iterator[bytes]:
    """The text in parts that end where a piece ends."""
    start = 0
    while len(text) - start > SLICE and (end := text.find(b".", start + SLICE)) >= 0:
        yield text[start:end]
        start = end + 1
    yield text[start:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str], np.ndarray, np.ndarray]]:
    """(words, languages, word number per place, language number per place); word 0 ends a piece."""
    pieces: list[bytes] = []
    owners: list[str] = []
    held = 0

    def whole() -> tuple[list[bytes], list[str], np.ndarray, np.ndarray]:
        # A piece end in front gets number 0.
        found = pc.ascii_split_whitespace(pa.array([b".", *pieces], pa.large_binary()).cast(pa.large_string()))
        numbered = found.flatten().dictionary_encode()
        langs = {lang: k for k, lang in enumerate(dict.fromkeys(owners))}
        owner = np.repeat([langs[lang] for lang in (owners[0], *owners)], np.diff(found.offsets.to_numpy()))
        pieces.clear(), owners.clear()
        return numbered.dictionary.cast(pa.large_binary()).to_pylist(), [*langs], numbered.indices.to_numpy().astype(np.int64), owner

    for batch in batches:
        for text, lang in zip(batch.column(0).cast(pa.large_binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for part in _slices((text or b"").translate(PLAIN)):
                pieces.append((part.replace(b".", b" . ") + b" .").strip())
                owners.append(lang)
                held += len(part)
                if held > CHUNK:
                    yield whole()
                    held = 0
    if pieces:
        yield whole()


def _same(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the number of rows of each distinct combination of small numbers."""
    key = columns[0]
    for column in columns[1:]:
        span = int(column.max()) + 1
        if int(key.max()) >= (1 << 62) // span:
            key = np.unique(key, return_inverse=True)[1]
        key = key * span + column
    return np.unique(key, return_index=True, return_counts=True)[1:]


def _packed(hashes: np.ndarray, n: np.ndarray, tasks: int, names: list[bytes] | None = None) -> pa.RecordBatch:
    """Counts of phrases in the order of their hashes, one row for each of the ``tasks`` that has any."""
    parts = ((hashes >> np.uint64(32)) * np.uint64(tasks)) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(hashes)]
    spans = [*zip(cuts, cuts[1:], strict=False)]
    return pa.record_batch(
        [
            pa.array(parts[cuts[:-1]].astype(np.int32)),
            pa.array([names and b"\n".join(names[i:j]) for i, j in spans], pa.binary()),
            pa.array([planes(hashes[i:j]) for i, j in spans], pa.binary()),
            pa.array([planes(n[i:j].astype(np.int64)) for i, j in spans], pa.binary()),
        ],
        ["part", "names", "hashes", "counts"],
    )


def _counted(batches: Iterator[pa.RecordBatch], now: Pass, longest: int, tasks: int) -> Iterator[pa.RecordBatch]:
    """Counts of wanted phrases by language and words, and of the border; in the first pass also of all words, as ''."""
    for words, langs, at, owner in _chunks(batches):
        of_word = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        of_lang = np.array([xxhash.xxh64_intdigest(x, 1) for x in langs], np.uint64)
        tags = [quote(lang).encode() for lang in langs]
        inside = at > 0
        names: list[bytes] = []
        named: list[tuple[np.ndarray, np.ndarray]] = []
        if now.first:
            names += tags
            named.append((of_lang, np.bincount(owner[inside], minlength=len(langs))))
        single = mixed(of_word[at] ^ of_lang[owner])
        keys, valid = single, inside
        known, fresh = np.ones(len(at) + 1, bool), np.full(len(at) + 1, now.first)
        rare: list[np.ndarray] = []
        for k in range(1, longest + 1):
            if k > 1:
                keys = mixed(keys[:-1] * STEP + single[k - 1 :])
                valid = valid[:-1] & inside[k - 1 :]
            border = valid & known[:-1] & known[1:] & (fresh[:-1] | fresh[1:])
            if now.wanted:
                fresh = valid & now.wanted.has(keys)
                known = fresh if now.known is now.wanted else fresh | valid & now.known.has(keys)
                border &= ~fresh
                if len(found := np.flatnonzero(fresh)):
                    first, n = _same([owner[found], *(at[found + j] for j in range(k))])
                    spots = found[first]
                    phrase = [[words[w] for w in at[spots + j].tolist()] for j in range(k)]
                    names += map(b" ".join, zip([tags[o] for o in owner[spots].tolist()], *phrase, strict=True))
                    named.append((keys[spots], n))
                if not now.first:
                    # An expansion counts all that failures may open, of any length, so that one pass closes it.
                    known, fresh = known | border, fresh | border
            else:
                known = fresh = valid
            rare.append(keys[border])
        if names:
            hashes, n = map(np.concatenate, zip(*named, strict=True))
            order = np.argsort(hashes)
            yield _packed(hashes[order], n[order], tasks, [names[k] for k in order.tolist()])
        if sum(map(len, rare)):
            yield _packed(*np.unique(np.concatenate(rare), return_counts=True), tasks)


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """What occurs ``least`` times, and the numbers of all words, from the packed rows of one task."""
    border: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    named: dict[bytes, list[int]] = {}
    held = 0

    def merge() -> None:
        h, n = map(np.concatenate, zip(*border, strict=True))
        order = np.argsort(h)
        h = h[order]
        starts = np.flatnonzero(np.append(True, h[1:] != h[:-1])[: len(h)])
        border[:] = [(h[starts], np.add.reduceat(n[order], starts) if len(h) else n)]

    for batch in batches:
        for names, hashes, counts in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            h, n = from_planes(hashes, np.uint64 if names is None else np.int64), from_planes(counts, np.int64)
            if names is not None:
                for name, key, count in zip(names.split(b"\n"), h.tolist(), n.tolist(), strict=True):
                    named.setdefault(name, [key, 0])[1] += count
                continue
            border.append((h, n))
            held += len(h)
            if held > HELD:
                merge()
                held = 0
    merge()
    h, n = border[0]
    parted = [(*name.decode().partition(" "), h, n) for name, (h, n) in named.items()]
    found = [(unquote(lang), phrase, h, n) for lang, _, phrase, h, n in parted if n >= least or not phrase]
    found += [(None, None, *pair) for pair in zip(h[n >= least].view(np.int64).tolist(), n[n >= least].tolist(), strict=True)]
    kinds = {"lang": pa.string(), "phrase": pa.string(), "hash": pa.int64(), "n": pa.int64()}
    yield pa.record_batch([pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds.values())], [*kinds])


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    ``docs`` has text and lang; null texts are empty, a null lang is ``und``. Pieces of text end at ``.,;:!?`` and line
    breaks; no phrase reaches over such an end. Words are parted by spaces and tabs, with A-Z in lower case. The phrase
    '' has the number of all words of the language. The result doesn't depend on the sample.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions())

    def counts(of: DataFrame, now: Pass, atleast: int, label: str) -> DataFrame:
        shared = spark.sparkContext.broadcast(now)
        packed = of.mapInArrow(lambda batches: _counted(batches, shared.value, longest, tasks), PACKED)
        return stored(packed.repartitionById(tasks, F.col("part")).mapInArrow(lambda batches: _frequent(batches, atleast), COUNTS), label)

    def hashes(found: DataFrame) -> DataFrame:
        return found.where("phrase is null or phrase != ''").select(F.lit(0).alias("shard"), F.col("hash").alias("key"))

    known = wanted = hashes(counts(texts.sample(SAMPLED, seed=1), Pass(), PROPOSED, "proposed"))
    passes: list[DataFrame] = []
    while not passes or not wanted.isEmpty():
        sought = build_bloom(wanted)
        found = counts(texts, Pass(sought, build_bloom(known) if passes else sought, not passes), least, "counted")
        passes.append(found.where("phrase is not null").select("lang", "phrase", "n"))
        # A filter's false finds may bring phrases to the border that were counted before.
        known = known.union(hashes(found.where("phrase is not null")))
        wanted = stored(hashes(found.where("phrase is null")).join(known, "key", "left_anti").select("shard", "key"), "failures")
        known = known.union(wanted)
    return reduce(DataFrame.union, passes).dropDuplicates(["lang", "phrase"])


def score_of_cut() -> Column:
    """a² / (l * r) in millionths, rounded down; exact also where the products don't fit into 64 bits."""
    return F.expr("cast((cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r) as bigint)")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    Cutting a phrase that occurs ``a`` times in two leaves parts that occur ``l`` and ``r`` times; the score is
    a² / (l * r) in millionths, for the cut that makes it lowest. Phrases are left out if a longer one that holds them
    occurs at least ``inside`` percent as often. ``n`` is the number of words of the language.
    """
    counts = stored(frequent_phrases(docs, longest, least), "phrases")
    split = F.split("phrase", " ")
    sized = counts.where("phrase != ''").withColumn("words", split).withColumn("size", F.size("words"))
    candidates = sized.where("size > 1").withColumnRenamed("n", "a")

    def part(start: str, length: str) -> Column:
        return F.array_join(F.slice("words", F.expr(start), F.expr(length)), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "size - k").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score_of_cut().alias("score"), "k", "l", "r")).alias("cut"))

    spots = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), k -> struct(k, s))))")
    longer = candidates.where("size > 2").withColumn("spot", F.explode(spots))
    longer = longer.select("lang", part("spot.k", "spot.s").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", "n")
    return best.join(F.broadcast(words), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
