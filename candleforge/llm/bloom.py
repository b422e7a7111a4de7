"""Blocked Bloom filters over 64-bit keys, built by Spark and probed by numpy.

A key sets four bits of one 64-bit block, so a probe reads one place in memory. Each shard has its own range of blocks.
A filter never takes more than ``MOST_BLOCKS`` blocks, which bounds what is broadcast; with more keys than fit well, more
probes pass that shouldn't, and what follows them must sort these out.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB.
MOST_BLOCKS = 1 << 21
#: So many keys share a block, at 21 bits each, while there is room.
KEYS_PER_BLOCK = 3


@dataclass(frozen=True)
class Bloom:
    """``blocks`` of all shards; ``starts`` and ``sizes`` say which belong to each."""

    blocks: np.ndarray
    starts: dict[int, int]
    sizes: dict[int, int]

    def has(self, keys: np.ndarray, shard: int = 0) -> np.ndarray:
        """Which ``keys`` (uint64, well mixed) may be in the shard; all that are in it."""
        if not self.sizes.get(shard):
            return np.zeros(keys.shape, bool)
        block = ((keys >> np.uint64(32)) * np.uint64(self.sizes[shard])) >> np.uint64(32)
        bits = np.zeros(keys.shape, np.uint64)
        for k in range(4):
            bits |= np.uint64(1) << ((keys >> np.uint64(6 * k)) & np.uint64(63))
        return self.blocks[block.astype(np.int64) + self.starts[shard]] & bits == bits


def build_bloom(keys: DataFrame, most_blocks: int = MOST_BLOCKS) -> Bloom:
    """The filter of ``keys`` (shard int, key long). Spark sets the bits; only whole blocks are fetched."""
    counts = {r.shard: r["count"] for r in keys.groupBy("shard").count().collect()}
    room = min(1.0, most_blocks * KEYS_PER_BLOCK / max(1, sum(counts.values())))
    sizes = {shard: max(1, int(n * room / KEYS_PER_BLOCK)) for shard, n in sorted(counts.items())}
    starts = dict(zip(sizes, np.cumsum([0, *sizes.values()])[:-1].tolist(), strict=True))
    blocks = np.zeros(sum(sizes.values()), np.uint64)
    if sizes:
        key = F.col("key")
        block = F.shiftright(F.shiftrightunsigned(key, 32) * _of_shard(sizes), 32) + _of_shard(starts)
        bits = F.lit(0).cast("long")
        for k in range(4):
            bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
        found = keys.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Bloom(blocks, starts, sizes)


def _of_shard(values: Mapping[int, int]) -> Column:
    """The value of a row's shard."""
    return F.create_map(*[F.lit(x) for shard, value in values.items() for x in (shard, int(value))])[F.col("shard")].cast("long")
