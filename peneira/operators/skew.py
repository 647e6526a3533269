"""Hot key detection and salted joins that distribute skewed keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import column, collection_literal
from peneira.operators.sizes import (
    broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from peneira.workspace import materialize

# Hot key detection samples this fraction of the rows when the estimated size exceeds SAMPLE_ABOVE_BYTES.
SAMPLE_FRACTION = 0.01
SAMPLE_ABOVE_BYTES = 1 << 30
# Keys with fewer rows than this are not worth salting, regardless of their share of the table.
HOT_KEY_SETTING = "spark.peneira.hotKeyMinRows"
DEFAULT_HOT_KEY_MIN_ROWS = 20_000
# Size estimates assume all columns are equally wide, so an estimate within this factor of the broadcast
# threshold is not trusted: the table is materialised to get its actual size.
ESTIMATE_MARGIN = 8

_SALT = "_salt"


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(column, keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``key_hash`` of each key larger than half an average partition to its number of salt buckets.

    There are fewer such keys than twice the shuffle partition count, which bounds what the driver collects. The
    mapping only affects how work is distributed, so sampling error or a hash collision cannot change any result.
    """
    spark = rows.sparkSession
    n_buckets = 2 * shuffle_partitions(spark)
    hashes = rows.select(key_hash(keys).alias("key"))
    fraction = SAMPLE_FRACTION if estimated_bytes(hashes) > SAMPLE_ABOVE_BYTES else 1.0
    counts = (
        hashes.sample(fraction, seed=0)
        .rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(n_buckets + 1)
    )
    sizes = {key: count / fraction for key, count in counts.collect()}

    rows_per_bucket = sizes.pop(None, 0) / n_buckets
    threshold = max(
        rows_per_bucket,
        int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_MIN_ROWS))),
    )
    return {
        key: math.ceil(size / rows_per_bucket)
        for key, size in sizes.items()
        if size > threshold
    }


def salt_bucket_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Return the salt bucket count for the row's key from a ``find_hot_keys`` result, or 1 if it is not hot."""
    counts = F.map_from_arrays(
        collection_literal(list(hot_keys), "array<bigint>"),
        collection_literal(list(hot_keys.values()), "array<int>"),
    )
    return F.coalesce(F.try_element_at(counts, key_hash(keys)), F.lit(1))


def salt(
    keys: Sequence[str], hot_keys: dict[int, int], spread_by: Sequence[str]
) -> Column:
    """Return the row's salt bucket. It is a hash of ``spread_by``, so it is deterministic across task retries."""
    return F.pmod(F.hash(*map(column, spread_by)), salt_bucket_count(keys, hot_keys))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``table``, which has one row per key, to ``rows``, which may be skewed on any key, including null.

    ``table`` is broadcast if it fits the broadcast threshold. Otherwise the hot keys of ``rows`` are salted by
    ``spread_by``, columns that distinguish rows within a key, and only those keys are replicated in ``table``.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame with similar keys as ``like`` to detect hot keys.
    """
    threshold = broadcast_threshold(table.sparkSession)
    if threshold / ESTIMATE_MARGIN < estimated_bytes(table) <= threshold:
        table = materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    hot_keys = find_hot_keys(rows if like is None else like, keys)
    if not hot_keys:
        return rows.join(table, list(keys), "left")
    salted = rows.withColumn(_SALT, salt(keys, hot_keys, spread_by))
    replicated = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_bucket_count(keys, hot_keys) - 1))
    )
    return salted.join(replicated, [*keys, _SALT], "left").drop(_SALT)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], id_cols: tuple[str, str]
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed. ``id_cols`` names the row id column of each side.

    Each side salts its own hot keys and is replicated across the other's salts, spreading a key over a grid of tasks.
    """
    sides = {"_left_piece": (left, id_cols[0]), "_right_piece": (right, id_cols[1])}
    hot_keys = {
        name: find_hot_keys(df.dropna(subset=list(keys)), keys)
        for name, (df, _) in sides.items()
    }

    def salt_and_replicate(side: str, other: str) -> DataFrame:
        df, id_col = sides[side]
        salted = df.withColumn(side, salt(keys, hot_keys[side], [id_col]))
        return salted.withColumn(
            other,
            F.explode(
                F.sequence(F.lit(0), salt_bucket_count(keys, hot_keys[other]) - 1)
            ),
        )

    return (
        salt_and_replicate(*sides)
        .join(salt_and_replicate(*reversed(sides)), [*keys, *sides])
        .drop(*sides)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        column(key).eqNullSafe(column(right_key))
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
