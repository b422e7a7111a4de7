"""Word shingles of whole Arrow batches, hashed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def planes(values: np.ndarray) -> bytes:
    """64-bit values byte plane by byte plane, which compresses well for sorted or small values."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def odd_weights(n: int, seed: int) -> np.ndarray:
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    return mixed(steps) | np.uint64(1)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of texts of about ``CHUNK_BYTES``; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, and where each row's words begin.

    Words are runs of bytes other than space and 0x09-0x0D, as in UTF-8 no other character holds these bytes.
    """
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        lead = int(starts[0])
        data, inside, starts = data[lead:], inside[lead:], starts - lead
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = (data.astype(np.uint64) + np.uint64(1)) * odd_weights(int(place.max()) + 1, 1)[place]
    values[~inside] = 0
    return mixed(np.add.reduceat(values, starts)), first


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its sorted distinct shingle hashes.

    A text of fewer than ``width`` words has one shingle, the whole sequence; one without words has none.
    """
    weights = odd_weights(width, 2)
    for row, data, offsets in text_chunks(texts):
        words, first = word_hashes(data, offsets)
        padded = np.append(words, np.zeros(width, np.uint64))
        sums = sum(padded[j : j + len(words)] * weights[j] for j in range(width)) if len(words) else words
        for k in range(len(offsets) - 1):
            a, b = int(first[k]), int(first[k + 1])
            if 0 < b - a < width:
                whole = np.sum(words[a:b] * weights[: b - a], dtype=np.uint64)
                yield row + k, mixed(np.array([whole], np.uint64))
            else:
                yield row + k, np.unique(mixed(sums[a : max(a, b - width + 1)]))
