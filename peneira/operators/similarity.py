"""Exact edit-distance joins that avoid a cross join.

If a string is split into k + 1 segments, k edits leave one of them intact and near its original position
(Pass-Join: Li, Deng, Wang and Feng, VLDB 2012). Only strings that share such a segment are compared. When too
many share one, as with a common first name, that segment is removed and the remainder is split in the same way,
until every bucket is small or has a high match rate. Large buckets are joined in tiles distributed across the
cluster. Candidates are never capped, so every match is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import collection_literal
from peneira.operators.columns import evaluate_once, union_by_name
from peneira.operators.skew import lookup
from peneira.workspace import materialize

# Buckets with more indexed strings than this are split further before pairs are compared.
BUCKET_SIZE = 64
# Splitting replicates matching strings into more buckets without separating them, so a bucket is not split if at
# least this fraction of its sampled pairs match. This affects only performance, never the result.
DENSE_MATCH_FRACTION = 0.25
SAMPLE_PAIRS = 32
# Approximate number of strings on each side of a tile in a large bucket.
TILE_SIDE = 256


def _entries(
    texts: DataFrame,
    text: str,
    within: Sequence[str],
    length_diffs: Iterable[int] | None,
) -> DataFrame:
    """Build probe entries, one per possible match length, or index entries if ``length_diffs`` is None.

    ``rest`` is the unmatched remainder of the string, and ``size`` is the remainder's length on the index side.
    """
    length_diff = (
        F.lit(0)
        if length_diffs is None
        else F.explode(collection_literal(list(length_diffs), "array<int>"))
    )
    entries = texts.select(
        F.struct("*").alias("item"),
        F.col(text).alias("rest"),
        *within,
        length_diff.alias("surplus"),
    )
    size = F.length("rest") - F.col("surplus")
    return entries.where(size >= 0).select(
        "item",
        F.lit(length_diffs is not None).alias("probes"),
        F.xxhash64(size, *within).alias("bucket"),
        "rest",
        size.alias("size"),
    )


def _split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment that it could share with a match."""
    n_segments = max_distance + 1
    placements = [
        {"part": part, "shift": shift}
        for part in range(n_segments)
        for shift in range(-part, part + 1)
    ]
    exploded = entries.select(
        "*",
        F.inline(collection_literal(placements, "array<struct<part:int,shift:int>>")),
    )

    rest, size, part, shift = (
        F.col(name) for name in ("rest", "size", "part", "shift")
    )
    start, end = (
        (size * boundary / n_segments).cast("int") + shift
        for boundary in (part, part + 1)
    )
    # Some intact segment has exactly `part` edits before it and at most `max_distance - part` after it.
    is_reachable = F.abs(F.length(rest) - size - shift) <= max_distance - part
    is_valid = F.when(
        F.col("probes"), is_reachable & (start >= 0) & (end <= F.length(rest))
    ).otherwise(shift == 0)
    return exploded.where(is_valid).select(
        "item",
        "probes",
        F.xxhash64("bucket", part, F.substr(rest, start + 1, end - start)).alias(
            "bucket"
        ),
        F.concat(F.left(rest, start), F.substr(rest, end + 1)).alias("rest"),
        (size - (end - start)).alias("size"),
    )


def _find_buckets_to_split(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return the buckets with a low match rate, estimated from up to ``SAMPLE_PAIRS`` pairs per bucket."""
    sample_slot = F.pmod(F.xxhash64("item", "probes"), SAMPLE_PAIRS)
    left, right = (
        F.min_by(
            "rest", F.when(F.col("probes") == is_probe, F.xxhash64("item", "rest"))
        ).alias(side)
        for side, is_probe in (("left", True), ("right", False))
    )
    sampled_pairs = entries.groupBy("bucket", sample_slot).agg(left, right)
    match_rate = F.avg(
        (F.levenshtein("left", "right", max_distance) >= 0).cast("double")
    )
    match_rates = sampled_pairs.groupBy("bucket").agg(
        F.coalesce(match_rate, F.lit(0.0)).alias("share")
    )
    return match_rates.where(F.col("share") < DENSE_MATCH_FRACTION).select(
        "bucket", F.lit(True).alias("cut")
    )


def _refine_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Split buckets until they are small or dense. Add each bucket's probe and index counts, both non-zero."""
    finished_dfs = []
    while True:
        entries = _split_buckets(entries, max_distance)
        side_counts = F.count_if("probes").alias("n_probing"), F.count_if(
            ~F.col("probes")
        ).alias("n_indexed")
        sizes = materialize(
            entries.groupBy("bucket")
            .agg(*side_counts)
            .where("n_probing > 0 and n_indexed > 0")
        )
        with_sizes = lookup(entries, sizes, ["bucket"], spread_by=["item"]).where(
            "n_indexed is not null"
        )
        if sizes.where(F.col("n_indexed") > bucket_size).isEmpty():
            return union_by_name(with_sizes, *finished_dfs)

        # A bucket whose remainder is too short to split contains mostly matches.
        with_sizes = materialize(with_sizes.distinct())
        oversized = with_sizes.where(
            (F.col("n_indexed") > bucket_size) & (F.col("size") > max_distance)
        )
        flagged = lookup(
            with_sizes,
            materialize(_find_buckets_to_split(oversized, max_distance)),
            ["bucket"],
            spread_by=["item"],
        )
        finished_dfs.append(flagged.where("cut is null").drop("cut"))
        entries = flagged.where("cut")


def _generate_candidate_pairs(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Pair the probe and index rows that share a bucket, as structs ``left`` and ``right``."""
    refined = _refine_buckets(entries, max_distance, bucket_size)
    n_rows, n_columns = (
        F.ceil(F.col(side) / TILE_SIDE) for side in ("n_probing", "n_indexed")
    )

    def assign_tiles(
        is_probe: bool, tile_row: Column, tile_col: Column, name: str
    ) -> DataFrame:
        side = refined.where(F.col("probes") == is_probe)
        return side.select(
            "bucket",
            tile_row.alias("row"),
            tile_col.alias("column"),
            F.col("item").alias(name),
        )

    item_row, item_col = (
        F.pmod(F.xxhash64("item"), count) for count in (n_rows, n_columns)
    )
    all_rows, all_cols = (
        F.explode(F.sequence(F.lit(0), count - 1)) for count in (n_rows, n_columns)
    )
    probe_df = assign_tiles(True, item_row, all_cols, "left")
    index_df = assign_tiles(False, all_rows, item_col, "right")
    return probe_df.join(index_df, ["bucket", "row", "column"])


def _verified(candidates: DataFrame, text: str, max_distance: int) -> DataFrame:
    """Keep the pairs within ``max_distance``, deduplicating first because a pair may share several buckets."""
    distance = F.levenshtein(F.col("left")[text], F.col("right")[text], max_distance)
    pairs = candidates.select("left", "right").distinct()
    return pairs.select("*", evaluate_once(distance.alias("distance"))).where(
        "distance >= 0"
    )


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    text: str,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Join rows whose ``text`` values are within a Levenshtein distance of ``max_distance``, in code points.

    Both inputs must have the same columns and are scanned several times. The result contains the two rows as
    structs ``left`` and ``right``, and their ``distance``.
    """
    length_diffs = range(-max_distance, max_distance + 1)
    entries = union_by_name(
        _entries(left, text, (), length_diffs), _entries(right, text, (), None)
    )
    return _verified(
        _generate_candidate_pairs(entries, max_distance, bucket_size),
        text,
        max_distance,
    )


def fuzzy_self_join(
    texts: DataFrame,
    text: str,
    max_distance: int,
    within: Sequence[str] = (),
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Self-join like ``fuzzy_join``, blocking on ``within``. Each matching pair of distinct rows appears once."""
    length_diffs = range(max_distance + 1)
    entries = union_by_name(
        _entries(texts, text, within, length_diffs), _entries(texts, text, within, None)
    )
    left, right = F.col("left"), F.col("right")
    # Only the longer string probes, so only equal-length pairs are found in both directions.
    condition = (F.length(left[text]) > F.length(right[text])) | (left > right)
    # Bucket ids are hashes and can collide, so check the blocking keys on the rows themselves.
    for name in within:
        condition &= left[name] == right[name]
    return _verified(
        _generate_candidate_pairs(entries, max_distance, bucket_size).where(condition),
        text,
        max_distance,
    )
