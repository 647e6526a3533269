"""Bloom filter that avoids shuffling wide rows when only a small fraction of them match in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter table, which bounds its broadcast size.
FILTER_WORDS = 1 << 21


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys`` and rows whose key definitely is not.

    Only the first part needs the exact join. Beyond tens of millions of keys the filter saturates and false
    positives grow that part towards all rows, which increases the shuffle but does not affect results.
    """
    word_index = F.pmod(F.xxhash64("key"), F.lit(FILTER_WORDS)).alias("word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(key), {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "word", "left")
    might_contain = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_contain).drop("word", "bits"), probed.where(
        ~might_contain
    ).drop("word", "bits")
