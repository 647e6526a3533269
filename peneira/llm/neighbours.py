"""Exact nearest neighbour search by inner product, as a block matrix join over int8 tiles.

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile. Each tile multiplies its
int8-quantised vectors and bounds the error of every product. Only pairs that could still be in a query's top k are
rescored with the original vectors, so quantisation saves work without losing recall. The per-tile top-k lists are
then merged with one heap per query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_elements_and_offsets,
)
from peneira.llm.corpus import stored
from peneira.operators.sizes import shuffle_partitions
from peneira.workspace import ship_package

# Maximum number of vector components per block; a tile holds two blocks.
BLOCK_COMPONENTS = 1 << 22
_MAX_CELLS_PER_BATCH = 1 << 20
_QUERIES_PER_BATCH = 1024
# Sums of this many int8 products stay below 2**24, so float32 matrix multiplication is exact.
_MAX_EXACT_FLOAT32_DIMENSIONS = 2**24 // 127**2
# Allows for floating-point error in the bounds themselves, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-9

_TOP_K_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("scores", pa.list_(pa.float64())),
    ]
)
_RANKED_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("rank", pa.int32()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
    ]
)


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scales`` times int8 ``codes``, with the norms of the codes and quantisation errors."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1)
        return cls(
            codes.astype(np.int8),
            max_abs / 127,
            norms,
            errors + _ROUNDING_TOLERANCE * norms,
        )


def iter_inner_product_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query batch's start index, and lower and upper bounds on its inner products with every candidate.

    By Cauchy-Schwarz, quantising q and x changes their product by at most |dq| (|x| + |dx|) + |q| |dx|. The bounds
    omit the query's own scale, which does not affect its ranking.
    """
    compute_dtype = (
        np.float32
        if candidates.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMENSIONS
        else np.float64
    )
    candidate_matrix = candidates.codes.T.astype(compute_dtype)
    error_factors = (
        np.stack([candidates.norms + candidates.errors, candidates.errors])
        * candidates.scales
    )
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(candidates.codes))
    for start in range(0, len(queries.codes), batch_size):
        batch = slice(start, start + batch_size)
        estimates = (
            queries.codes[batch].astype(compute_dtype) @ candidate_matrix
        ) * candidates.scales
        margins = (
            np.stack([queries.errors[batch], queries.norms[batch]], axis=1)
            @ error_factors
        )
        yield start, estimates - margins, estimates + margins


def _exact_inner_products(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products by summing in component order, so identical vectors tie exactly across tiles."""
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(queries.T, candidates.T):
        scores += query_values[rows] * candidate_values[columns]
    return scores


def _index_within_group(sorted_labels: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_labels)) - sorted_labels.searchsorted(sorted_labels)


def _block(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.filter(
        pc.equal(pc.list_value_length(table["vector"]), dimensions)
    ).sort_by("id")
    components, _ = get_elements_and_offsets(table["vector"].combine_chunks())
    return table["id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), dimensions
    )


def _iter_top_k_batches(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    query_ids, query_vectors = _block(queries, dimensions)
    ids, vectors = _block(candidates, dimensions)
    # Among duplicate vectors only the k + 1 lowest ids are needed, since one of them may be the query itself.
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.itemsize * dimensions}").ravel(), return_inverse=True
    )
    group_order = np.argsort(group_ids, kind="stable")
    eligible = group_order[_index_within_group(group_ids[group_order]) <= k]
    ids, vectors = ids[eligible], vectors[eligible]

    for start, lower, upper in iter_inner_product_bounds(
        QuantisedVectors.of(query_vectors), QuantisedVectors.of(vectors)
    ):
        is_not_self = query_ids[start : start + len(lower), None] != ids
        kth = max(0, len(ids) - k)
        kth_lower_bound = np.partition(
            np.where(is_not_self, lower, -np.inf), kth, axis=1
        )[:, kth, None]
        rows, columns = np.nonzero(is_not_self & (upper >= kth_lower_bound))
        scores = _exact_inner_products(query_vectors, vectors, start + rows, columns)

        order = np.lexsort((ids[columns], -scores, rows))
        top_k = order[_index_within_group(rows[order]) < k]
        offsets = lengths_to_offsets(np.bincount(rows[top_k], minlength=len(lower)))
        list_arrays = [
            to_list_array(ids[columns[top_k]], offsets),
            to_list_array(scores[top_k], offsets),
        ]
        yield pa.record_batch(
            [query_ids[start : start + len(lower)], *list_arrays], _TOP_K_SCHEMA
        )


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ids and exact scores of each query's top ``k`` candidates within a tile, highest score first."""
    common_dimensions = np.intersect1d(
        *(
            pc.list_value_length(side["vector"]).to_numpy()
            for side in (queries, candidates)
        )
    )
    batches = [
        batch
        for dimensions in common_dimensions.tolist()
        for batch in _iter_top_k_batches(queries, candidates, dimensions, k)
    ]
    return pa.Table.from_batches(batches, _TOP_K_SCHEMA)


def _merged(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-tile top-k lists, which must be sorted by query id, using a heap of at most ``k`` entries per query."""

    def rank_neighbours(query_id: int, tile_results: Iterator[dict]) -> list[tuple]:
        heap = []
        for result in tile_results:
            for entry in zip(result["scores"], (-vec_id for vec_id in result["ids"])):
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif heapq.heappushpop(heap, entry) is entry:
                    break
        return [
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1)
        ]

    tile_results = (row for batch in batches for row in batch.to_pylist())
    rankings = (
        rank_neighbours(*group)
        for group in groupby(tile_results, itemgetter("query_id"))
    )
    for ranking_batch in batched(filter(None, rankings), _QUERIES_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*(row for rows in ranking_batch for row in rows)))),
            _RANKED_SCHEMA,
        )


def _prepare_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = vectors.select(
        column(id_column).cast("bigint").alias("id"), column(vector).alias("vector")
    )
    # Spark sorts NaN above infinity, so one comparison excludes both, and a null component makes it null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_vectors = df.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return stored(valid_vectors.groupBy("id").agg(F.max("vector").alias("vector")))


def _group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
    tiled = df.select(
        query_block.alias("query_block"),
        candidate_block.alias("candidate_block"),
        "id",
        "vector",
    )
    return tiled.groupBy("query_block", "candidate_block")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all candidates if there are fewer.

    The output columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product
    of the original vectors. Ties are broken by lowest id, and the candidate with the query's own id is excluded.

    Rows are ignored if their integer id is null, or their vector is null, empty, zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. If either input is empty, no rows are returned. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_package(spark)
    sides = [_prepare_vectors(df, id_column, vector) for df in (queries, candidates)]
    component_counts = [
        side.agg(F.sum(F.size("vector"))).first()[0] or 1 for side in sides
    ]
    # Square tiles minimise shuffle volume. They shrink below the memory limit only to give every partition a tile.
    block_size = min(
        block_components,
        math.sqrt(math.prod(component_counts) / shuffle_partitions(spark)),
    )
    block_counts = [math.ceil(total / block_size) for total in component_counts]
    assigned_blocks = [
        F.pmod(F.xxhash64("id"), F.lit(count)).cast("int") for count in block_counts
    ]
    all_blocks = [
        F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in block_counts
    ]

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_tile(query_block, candidate_block, k)

    tiles = _group_by_tile(sides[0], assigned_blocks[0], all_blocks[1]).cogroup(
        _group_by_tile(sides[1], all_blocks[0], assigned_blocks[1])
    )
    tile_results = tiles.applyInArrow(
        search, "query_id bigint, ids array<bigint>, scores array<double>"
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merged, k), "query_id bigint, rank int, vec_id bigint, score double"
    )
