"""Token counts of whole texts under a byte-level BPE model, without making any tokens.

A text is cut into the pieces that merging never leaves. Each piece starts as a linked list of bytes; a heap gives the
adjacent pair that merges first. The count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.tables import read_table

MODEL = "byte_bpe_50k.json"
#: A document with more tokens than this doesn't fit into one training sequence.
SEQUENCE = 1024
#: Unicode's white space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A space and the word after it, or white space: no piece reaches over the end of one.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Letters and numbers that Unicode has only had since version 17, in hex; byte-level models take them for symbols.
NEWER = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959 10ec5-10ec7
10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6
187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81
1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e
2cea2-2cead 323b0-33479 3d000-3fc3f
"""
_NEWER = "".join("-".join(f"\\U{int(end, 16):08x}" for end in span.split("-")) for span in NEWER.split())
LETTER, NUMBER = (rf"[\p{{{kind}}}--[{_NEWER}]]" for kind in "LN")
#: English endings, letters, numbers and symbols each with a space before, and white space.
PIECE = rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Chunks and pieces of at most this many characters are remembered, up to this number of each.
SHORT, REMEMBERED = 48, 300_000


class Merges:
    """How a model merges: ``pairs`` of strings with one character per byte, the first to merge first.

    ``special`` are strings that are one token each, wherever they stand.
    """

    def __init__(self, pairs: Iterable[tuple[str, str]], special: Iterable[str] = ()) -> None:
        self.special = tuple(special)
        symbols = {chr(b): b for b in range(256)}
        self.made: list[int] = []
        self.ranks: dict[int, int] = {}
        for rank, (a, b) in enumerate(pairs):
            self.made.append(symbols.setdefault(a + b, len(symbols)))
            self.ranks[symbols[a] << 32 | symbols[b]] = rank

    def count(self, piece: str) -> int:
        """The number of tokens of one piece: its bytes less the merges, always of the first pair of lowest rank."""
        parts = list(piece.encode())
        n, none = len(parts), len(self.made)
        rank_of, made = self.ranks.get, self.made
        best = [rank_of(a << 32 | b, none) for a, b in pairwise(parts)]
        heap = [rank * n + k for k, rank in enumerate(best) if rank < none]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        best.append(none)
        tokens = n
        while heap:
            rank, k = divmod(heappop(heap), n)
            if best[k] != rank:
                continue
            tokens -= 1
            new = parts[k] = made[rank]
            best[after[k]] = none
            end = after[k] = after[after[k]]
            best[k] = none
            if end < n:
                before[end] = k
                best[k] = rank = rank_of(new << 32 | parts[end], none)
                if rank < none:
                    heappush(heap, rank * n + k)
            left = before[k]
            if left >= 0:
                best[left] = rank = rank_of(parts[left] << 32 | new, none)
                if rank < none:
                    heappush(heap, rank * n + left)
        return tokens


def load_merges(model: str) -> Merges:
    """Read the merges of a byte-level BPE model in the JSON form of the tokenizers library."""
    with open(model, encoding="utf-8") as file:
        data = json.load(file)
    if data["model"]["type"] != "BPE" or data["pre_tokenizer"]["type"] != "ByteLevel" or data["normalizer"] or data["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{model} is not a plain byte-level BPE model")
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in data["added_tokens"]):
        raise ValueError(f"{model} has added tokens that take in their surroundings")
    # Bytes that can't be printed stand as the characters from 256 on, in order.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printed)]
    to_byte = {256 + k: b for k, b in enumerate(hidden)}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in data["model"]["merges"])
    return Merges([(a.translate(to_byte), b.translate(to_byte)) for a, b in pairs], [token["content"] for token in data["added_tokens"]])


class _Known(dict):
    """Counts by string, found by ``count``. The first ``REMEMBERED`` are kept, among them nearly all frequent ones."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, text: str) -> int:
        n = self.count(text)
        if len(text) <= SHORT and len(self) < REMEMBERED:
            self[text] = n
        return n


def token_counter(merges: Merges) -> Column:
    """A column function: the number of tokens of each text, special strings inside it counting as one; 0 for null."""
    special = re.compile("|".join(map(re.escape, sorted(merges.special, key=len, reverse=True))) or r"(?!)")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cut = regex.compile(PIECE, regex.V1).findall
        pieces = _Known(merges.count)
        chunks = _Known(lambda chunk: sum(pieces[piece] for piece in cut(chunk)))

        def tokens(text: str) -> int:
            parts = special.split(text)
            return len(parts) - 1 + sum(chunks[chunk] for part in parts for chunk in CHUNK.findall(part))

        for texts in batches:
            yield pa.array([tokens(text.as_py() or "") for text in texts], pa.int64())

    return count


def count_tokens(docs: DataFrame, merges: Merges) -> DataFrame:
    """``docs`` with its column ``text`` replaced by n_bytes (UTF-8), n_tokens and over_limit (more than ``SEQUENCE``).

    Null and empty texts have no bytes and no tokens. Texts are never cut, and every row is kept. Columns that already
    have one of the new names are replaced.
    """
    counted = token_counter(merges)(F.col("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    others = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens", "over_limit")]
    rows = docs.select(*others, size.alias("n_bytes"), counted.alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document, by the model in the folder that TOKENIZER_DIR names."""
    merges = load_merges(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), merges)
