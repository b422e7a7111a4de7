"""SentencePiece encoding and decoding of whole texts with a BPE model.

Texts are cut into marked words. The distinct words of a batch are sorted, which is the order of a depth-first walk
through their trie: each word starts from the forward states that it shares with the word before.

The forward state after a character is the last piece of the best segmentation so far. In byte-pair encoding a piece may
follow another only if merging both texts anew gives the same two pieces, and exactly one piece fits at each place; the
walk therefore finds what merging the whole word would find.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
MARK = "\u2581"
#: A marked word: marks (the spaces of the text) and what follows up to the next mark.
MARKED = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words and pairs of pieces that a task remembers; longer words are forgotten with their batch.
REMEMBERED, SHORT = 100_000, 64
#: Texts whose words are walked through at once.
BATCH = 512


@dataclass
class Pieces:
    """The pieces of a BPE model: ``ranks`` by text (a lower rank merges first), ``ids``, and the ids of single bytes.

    ``states`` is how each piece is merged, ``whole`` are the pieces that merging can make, ``tails`` all their endings, ``fits`` the pairs looked at so far.
    """

    ids: dict[str, int]
    ranks: dict[str, float]
    bytes_at: int
    fits: dict[tuple[str, str], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.states = {piece: self.merging(piece) for piece in self.ids}
        self.whole = {piece for piece, states in self.states.items() if states[-1][1] == piece}
        self.tails = {piece[k:] for piece in self.whole for k in range(len(piece))}

    def merging(self, text: str) -> list[tuple[float, str, str]]:
        """The states of merging a text pair by pair, always the first of the best: (next rank, first part, last part)."""
        parts, states = list(text), []
        while True:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks, default=np.inf)
            states.append((best, parts[0], parts[-1]))
            if best == np.inf:
                return states
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def may_follow(self, last: str, piece: str) -> bool:
        """Whether ``last`` and ``piece`` stay apart when both are merged anew, side by side."""
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        left = self.states.get(last) or [(np.inf, last, last)]
        right = self.states.get(piece) or [(np.inf, piece, piece)]
        i = j = 0
        while True:
            (a, _, end), (b, start, _) = left[i], right[j]
            across = self.ranks.get(end + start, np.inf)
            if across < a and across <= b or a == b == np.inf:
                found = self.fits[last, piece] = across == np.inf
                return found
            i, j = (i + 1, j) if a <= b else (i, j + 1)

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        known = self.ids.get(piece)
        return (known,) if known is not None else tuple(self.bytes_at + b for b in piece.encode("utf-8", "replace"))

    def encode_words(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """The ids of distinct words, by one walk through their trie.

        ``lasts`` holds the last piece after each character of the current path; a word's pieces are read off backwards.
        """
        found: dict[str, tuple[int, ...]] = {}
        before, lasts = "", [""]
        whole, tails, fits = self.whole, self.tails, self.fits
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                same += 1
            del lasts[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece in whole or start == end - 1:
                        pair = lasts[start], piece
                        if (fit := fits.get(pair)) is None:
                            fit = not start or self.may_follow(*pair)
                        if fit:
                            lasts.append(piece)
                            break
                    elif piece not in tails:
                        raise ValueError(f"no segmentation of {word!r}")
            parts, end = [], len(word)
            while end:
                parts.append(self.piece_ids(lasts[end]))
                end -= len(lasts[end])
            found[word] = tuple(chain.from_iterable(reversed(parts)))
            before = word
        return found


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> Pieces:
    """The pieces of a SentencePiece BPE model with byte fallback, given its file's content; made once per worker."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    normal = [i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
    ids = {processor.id_to_piece(i): i for i in normal}
    if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in ids):
        raise ValueError("the model has pieces that reach over a word's end")
    return Pieces(ids, {p: -processor.get_score(i) for p, i in ids.items()}, processor.piece_to_id("<0x00>"))


def marked_words(text: str) -> list[str]:
    return MARKED.findall(MARK + text.replace(" ", MARK)) if text else []


def decode(ids: Iterable[int], parts: dict[int, bytes]) -> str:
    """The text of piece ids; the mark put before the first word is dropped."""
    return b"".join(map(parts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, piece_ids, n_pieces and ``decoded``, the text read back from the ids.

    Null and empty texts have no pieces and decode to an empty text. No text is cut.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        known: dict[str, tuple[int, ...]] = {}
        parts = {i: piece.replace(MARK, " ").encode() for piece, i in pieces.ids.items()}
        parts |= {pieces.bytes_at + b: bytes([b]) for b in range(256)}
        for batch in (whole.slice(k, BATCH) for whole in batches for k in range(0, whole.num_rows, BATCH)):
            words = [marked_words(text or "") for text in batch.column(1).to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = pieces.encode_words([w for w in set().union(*words) if w not in known])
            known.update(new)
            ids = [array("i", chain.from_iterable(map(known.__getitem__, row))) for row in words]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.frombuffer(i, np.int32) for i in ids])))
            yield pa.record_batch([batch.column(0), lists, pa.array([decode(i, parts) for i in ids], pa.string())], ["doc_id", "piece_ids", "decoded"])
            for word in new:
                if len(word) > SHORT:
                    del known[word]

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(coded, f"doc_id {kind}, piece_ids array<int>, decoded string")
    return rows.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with a digest of the text decoded from them."""
    return encoded_documents(spark, read_table(spark, data_dir, "documents"), data_dir)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` as piece ids, by the model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = file.read()
    return encode_texts(docs, model).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
