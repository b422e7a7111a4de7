"""Near-duplicate classes of documents by the Jaccard similarity of their word shingles.

All distinct shingles stand in one global order, rare before frequent, that is cut into fragments. Documents that may
be similar are paired by the rare heads of their sets; the overlap of a pair is counted in each fragment separately,
and the counts are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.components import connected_components
from candleforge.llm.shingles import from_planes, planes, shingle_sets
from candleforge.llm.tables import read_table, small_side, stored, without

#: Shingles found in this many documents or more count as equally frequent, which bounds what a task holds of each.
FREQUENT = 4096
#: The global order is cut where the number of documents reaches these values.
CUTS = (2, 3, 16, 256)
#: Shingle occurrences that one task sorts at once.
TASK_ENTRIES = 4_000_000
PACKED = "part int, hashes binary, ids binary"
#: Found in every text that has a word.
WORD = r"[^\x20\x09-\x0D]"


def near_classes(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per ``doc_id`` of ``docs`` (doc_id, text): n_shingles, component_id.

    Two documents link when their sets of ``width``-word shingles have 100 * intersection >= percent * union;
    ``component_id`` is the smallest doc_id reachable by links. Null texts and texts without words have no shingles and
    link with nothing. Rows without a doc_id are left out; if a doc_id repeats with different texts, the one with the
    smallest digest counts, of those that have words. Other columns are ignored.
    """
    digest = F.when(F.col("text").rlike(WORD), F.unhex(F.md5("text")))
    docs = docs.where("doc_id is not null").select("doc_id", "text", digest.alias("digest"))
    known = F.coalesce("digest", F.lit(bytearray()))
    each = docs.groupBy("doc_id").agg(F.min("digest").alias("digest"), (F.min(known) != F.max(known)).alias("differ"), F.max(F.octet_length("text")).alias("bytes"))
    same = each.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = each.join(same, "digest", "left").select("doc_id", "digest", F.coalesce("first_id", "doc_id").alias("first_id"), "differ", "bytes")
    copies = stored(copies, "copies")
    later = F.col("doc_id") != F.col("first_id")
    sizes = copies.agg(F.count_if(later | F.col("differ")).alias("n"), F.sum("bytes").alias("bytes")).first()
    chosen = copies.where(later | F.col("differ")).select("doc_id", F.when(~later, F.col("digest")).alias("only"), F.lit(True).alias("some"))
    texts = docs.select("doc_id", "text").join(small_side(chosen, sizes["n"]), "doc_id", "left").where(F.col("some").isNull() | (F.col("only") == digest))

    sets = stored(_shared_sets(texts, width, percent, sizes["bytes"] or 0), "shingles")
    heads = _heads(sets, percent)
    segments = _segments(sets)
    links = stored(_similar(_hub_pairs(heads, percent), segments, percent), "similar")
    classes = connected_components(links)
    rest = _similar(_open_pairs(heads, classes, percent), segments, percent)
    whole = connected_components(links.union(rest))

    found = copies.join(sets.select(F.col("doc_id").alias("first_id"), "n_shingles"), "first_id", "left")
    found = found.join(whole.withColumnRenamed("node", "first_id"), "first_id", "left")
    return found.select("doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id"))


def _shared_sets(texts: DataFrame, width: int, percent: int, text_bytes: int) -> DataFrame:
    """doc_id, n_shingles, n_own (shingles of no other document) and the shared ones (n_docs, hash) in global order.

    ``shared`` is null for documents with too many own shingles to be similar to any other.
    """
    spark = texts.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes // (6 * TASK_ENTRIES))
    bits = int(tasks * 8).bit_length()
    packed = texts.select("doc_id", "text").mapInArrow(lambda batches: _packed(batches, width, bits), PACKED)
    dealt = packed.repartition(tasks, "part").sortWithinPartitions("part")
    entries = dealt.mapInArrow(_shared, "doc_id long, n_docs int, hash long")
    sets = entries.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("n_docs", "hash"))).alias("all"))
    sets = sets.select("doc_id", F.col("all")[0]["hash"].alias("n_shingles"), F.expr("slice(all, 2, size(all))").alias("shared"))
    sets = sets.withColumn("n_own", F.col("n_shingles") - F.size("shared"))
    return sets.withColumn("shared", F.when(F.col("n_own") < _head(percent), F.col("shared")))


def _head(percent: int) -> Column:
    """How many of its rarest shingles hold one of every similar document's rarest."""
    n = F.col("n_shingles")
    return n - F.ceil(n * percent / 100) + 1


def _packed(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Shingles and their documents, packed by the hashes' first ``bits``; set sizes go to parts below 0."""
    sets: list[np.ndarray] = []
    ids: list[int] = []

    def rows() -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], np.int64)
        own = np.array(ids, np.int64)
        hashes = np.concatenate(sets)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], np.repeat(own, sizes)[order]
        cuts = np.flatnonzero(np.diff(hashes >> np.uint64(64 - bits))) + 1
        pieces = [(h, i) for h, i in zip(np.split(hashes, cuts), np.split(owners, cuts), strict=True) if len(h)]
        parts = [-1 - ids[0] % (1 << bits), *(int(h[0] >> np.uint64(64 - bits)) for h, _ in pieces)]
        pieces = [(sizes, own), *pieces]
        sets.clear(), ids.clear()
        return pa.record_batch([pa.array(parts, pa.int32()), pa.array([planes(h) for h, _ in pieces], pa.binary()), pa.array([planes(i) for _, i in pieces], pa.binary())], ["part", "hashes", "ids"])

    held = 0
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for row, found in shingle_sets(batch.column(1), width):
            sets.append(found)
            ids.append(doc_ids[row])
            held += len(found) + 1
            if held > 1_000_000:
                yield rows()
                held = 0
    if sets:
        yield rows()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(document, number of documents, shingle) of shingles in two documents or more; a set's size has number 0.

    Parts come one after another. When a part grows large, its frequent shingles are passed on at once, so that a
    shingle which most documents share never fills the memory.
    """
    part, hashes, ids, frequent, held = None, [], [], np.zeros(0, np.uint64), 0

    def batch_of(n_docs: np.ndarray, h: np.ndarray, i: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(i), pa.array(n_docs.astype(np.int32)), pa.array(h.view(np.int64))], ["doc_id", "n_docs", "hash"])

    def counted(last: bool) -> pa.RecordBatch:
        nonlocal frequent, held
        h, i = np.concatenate(hashes), np.concatenate(ids)
        order = np.argsort(h)
        h, i = h[order], i[order]
        starts = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
        times = np.diff(np.append(starts, len(h)))
        n_docs = np.minimum(times, FREQUENT)
        n_docs[np.isin(h[starts], frequent)] = FREQUENT
        frequent = np.union1d(frequent, h[starts][n_docs == FREQUENT])
        n_docs = np.repeat(n_docs, times)
        gone = n_docs >= (2 if last else FREQUENT)
        hashes[:], ids[:] = ([], []) if last else ([h[~gone]], [i[~gone]])
        held = 0
        return batch_of(n_docs[gone], h[gone], i[gone])

    for batch in batches:
        for now, packed_hashes, packed_ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now < 0:
                sizes = from_planes(packed_hashes, np.uint64)
                yield batch_of(np.zeros(len(sizes)), sizes, from_planes(packed_ids, np.int64))
                continue
            if now != part and hashes:
                yield counted(last=True)
                frequent = frequent[:0]
            part = now
            hashes.append(from_planes(packed_hashes, np.uint64))
            ids.append(from_planes(packed_ids, np.int64))
            held += len(ids[-1])
            if held > TASK_ENTRIES:
                yield counted(last=False)
    if hashes:
        yield counted(last=True)


def _heads(sets: DataFrame, percent: int) -> DataFrame:
    """The shared shingles among each document's rarest, with their place in its set."""
    head = F.slice("shared", F.lit(1), (_head(percent) - F.col("n_own")).cast("int"))
    rows = sets.where("shared is not null and size(shared) > 0").select("doc_id", "n_shingles", "n_own", F.posexplode(head).alias("at", "token"))
    return rows.select(F.col("token.hash").alias("token"), F.struct("doc_id", "n_shingles", "n_own", (F.col("n_own") + F.col("at")).alias("place")).alias("x"))


def _may_link(percent: int) -> Column:
    """True for x and y if their sets' sizes, and what follows their first common shingle, leave enough overlap."""
    most = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    return (100 + percent) * most >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def _pairs(joined: DataFrame) -> DataFrame:
    a, b = F.col("x.doc_id"), F.col("y.doc_id")
    return joined.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _hub_pairs(heads: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document with two hubs of each of its rare shingles: the least edited one and one by chance."""
    x = F.col("x")
    hubs = heads.groupBy("token").agg(
        F.min_by(x, F.struct(x["n_own"] / x["n_shingles"], x["doc_id"])).alias("plain"),
        F.min_by(x, F.struct(F.xxhash64("token", x["doc_id"]), x["doc_id"])).alias("chance"),
        F.count("*").alias("n"),
    )
    hubs = hubs.where("n > 1").select("token", F.explode(F.array_distinct(F.array("plain", "chance"))).alias("y"))
    return _pairs(heads.join(hubs, "token").where("x.doc_id != y.doc_id").where(_may_link(percent)))


def _open_pairs(heads: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Every pair that may link and isn't yet in one class.

    Around each shingle, documents outside the class of its least edited one meet all others; the rest, mostly one
    large class, needn't meet each other.
    """
    x = F.col("x")
    known = heads.join(classes.select(F.col("node").alias("id"), "component"), x["doc_id"] == F.col("id"), "left")
    known = known.select("token", "x", F.coalesce("component", x["doc_id"]).alias("class"))
    main = known.groupBy("token").agg(F.min_by("class", F.struct(x["n_own"] / x["n_shingles"], x["doc_id"])).alias("main"), F.min("class").alias("low"), F.max("class").alias("high"))
    main = main.where("low != high").select("token", "main")
    outside = known.join(main, "token").where("class != main").drop("main")
    others = known.select("token", F.col("x").alias("y"), F.col("class").alias("other"))
    return _pairs(outside.join(others, "token").where("class != other").where(_may_link(percent)))


def _segments(sets: DataFrame) -> DataFrame:
    """Each set that may be similar to another, cut into the fragments of the global order."""

    def part(low: int, end: int) -> Column:
        inside = F.filter("shared", lambda s: (s["n_docs"] >= low) & (s["n_docs"] < end))
        return F.struct(F.lit(low).alias("fragment"), F.transform(inside, lambda s: s["hash"]).alias("hashes"))

    cut = [part(low, end) for low, end in zip(CUTS, [*CUTS[1:], FREQUENT + 1], strict=True)]
    rows = sets.where("shared is not null").select("doc_id", "n_shingles", F.explode(F.array(*cut)).alias("s"))
    return rows.select("doc_id", "n_shingles", "s.fragment", "s.hashes").where(F.size("hashes") > 0)


def _similar(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlaps, counted in each fragment and summed, reach the similarity."""
    left = segments.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), "fragment", F.col("hashes").alias("in_a"))
    right = segments.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), "fragment", F.col("hashes").alias("in_b"))
    part = pairs.join(left, "a").join(right, ["b", "fragment"])
    part = part.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), F.size(F.array_intersect("in_a", "in_b")).alias("common"))
    return part.groupBy("a", "b", "n").agg(F.sum("common").alias("common")).where((100 + percent) * F.col("common") >= percent * F.col("n")).select("a", "b")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 5-word shingles, similarity 0.75."""
    return near_classes(read_table(spark, data_dir, "documents"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest doc_id."""
    return without(docs, near_classes(docs).where("doc_id != component_id"))
