"""URL rules looked up in a sorted array of 64-bit digests, mapped into memory.

The index file holds the sorted xxhash digests of all rules, then where each rule's text begins, then the texts. Tasks
map it instead of loading it, find digests by binary search, a batch at a time, and compare the stored text, so that
equal digests of different strings never match.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import IO

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.tables import read_table

#: (host and path, verdict): a rule holds for the host and its subdomains, for paths that begin with the rule's.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


class DigestArray:
    """Strings with a number each, found by their digests in a mapped file."""

    def __init__(self, file: IO[bytes]) -> None:
        data = np.memmap(file, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        ends = [8, 8 + 8 * n, 16 + 16 * n, 16 + 24 * n]
        self.keys, self.places = data[ends[0] : ends[1]].view(np.uint64), data[ends[1] : ends[2]].view(np.int64)
        self.values, self.texts = data[ends[2] : ends[3]].view(np.int64), data[ends[3] :]

    @staticmethod
    def packed(entries: dict[str, int]) -> bytes:
        rows = sorted((xxhash.xxh64_intdigest(text), text.encode(), value) for text, value in entries.items())
        places = np.cumsum([0, *(len(text) for _, text, _ in rows)])
        parts = [np.array([len(rows)]), np.array([k for k, _, _ in rows], np.uint64), places, np.array([v for _, _, v in rows], np.int64)]
        return b"".join([*(part.tobytes() for part in parts), *(text for _, text, _ in rows)])

    def find(self, texts: list[str]) -> np.ndarray:
        """Each text's number, -1 if it isn't stored."""
        wanted = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
        at = np.searchsorted(self.keys, wanted)
        found = np.full(len(texts), -1, np.int64)
        for k in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted) if len(self.keys) else ():
            row, text = int(at[k]), texts[k].encode()
            while row < len(self.keys) and self.keys[row] == wanted[k]:
                if self.texts[self.places[row] : self.places[row + 1]].tobytes() == text:
                    found[k] = self.values[row]
                    break
                row += 1
        return found


def longest_rule(spark: SparkSession, rules: dict[str, str]) -> Column:
    """A function of (host, path): the longest rule that holds, else null.

    The packed index is broadcast once; each task maps it from an unnamed file of its own.
    """
    packed = spark.sparkContext.broadcast(DigestArray.packed({rule: k for k, rule in enumerate(rules)}))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})

    @F.pandas_udf("string")
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        file = tempfile.TemporaryFile()
        file.write(packed.value)
        file.flush()
        index = DigestArray(file)
        for hosts, paths in batches:
            tried, rows = [], []
            for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
                labels = host.split(".")
                for k in range(len(labels) if host else 0):
                    domain = ".".join(labels[k:])
                    fitting = [domain + path[:n] for n in lengths if n <= len(path)]
                    tried += fitting
                    rows += [row] * len(fitting)
            best: list[str | None] = [None] * len(hosts)
            for k in np.flatnonzero(index.find(tried) >= 0):
                if len(tried[k]) > len(best[rows[k]] or ""):
                    best[rows[k]] = tried[k]
            yield pd.Series(best, dtype="object")

    return find


def filter_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    The longest rule that holds decides; without one (also for null URLs) the verdict is ``default``.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("rule", longest_rule(pages.sparkSession, rules)("host", "path"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return judged.withColumn("verdict", F.coalesce(F.try_element_at(verdicts, F.col("rule")), F.lit(default)))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules block."""
    return filter_urls(read_table(spark, data_dir, "pages"), dict(RULES))
