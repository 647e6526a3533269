"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with built-in Spark functions.

Each key maps to one 512-bit block and sets one bit in each of its eight words. The filter is therefore a table
with one row per block: tasks build it with a bitwise OR aggregation, and a probe is a single broadcast lookup.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.llm.corpus import stored

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 12
# Caps the broadcast at 32 MB of bits. Above 22 million keys false positives increase, but there are no false negatives.
MAX_BLOCKS = 1 << 19

_WORD_COLUMNS = [f"word_{i}" for i in range(WORDS_PER_BLOCK)]
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(bit_hash, {6 * i}) & 63))"
    for i in range(WORDS_PER_BLOCK)
]


def _build_hash_columns(n_blocks: int) -> dict[str, Column]:
    return {
        "block": F.pmod(F.hash("key"), F.lit(n_blocks)),
        "bit_hash": F.xxhash64("key"),
    }


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. Only those with at least one bit set are materialized in ``blocks``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> BlockedBloomFilter:
        """Build a filter from the ``key`` column of a materialized DataFrame."""
        n_blocks = min(
            max_blocks,
            math.ceil(max(1, keys.count()) * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)),
        )
        words = [
            F.bit_or(F.expr(mask)).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        ]
        return cls(
            stored(
                keys.withColumns(_build_hash_columns(n_blocks))
                .groupBy("block")
                .agg(*words)
            ),
            n_blocks,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches on ``key``, without a shuffle."""
        probed = df.withColumns(_build_hash_columns(self.n_blocks)).join(
            F.broadcast(self.blocks), "block", "left"
        )
        has_all_bits = " and ".join(
            f"({word} & {mask}) != 0"
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        )
        might_contain = F.expr(has_all_bits).eqNullSafe(True)
        return probed.where(might_contain).select(*df.columns), probed.where(
            ~might_contain
        ).select(*df.columns)
