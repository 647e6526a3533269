import math
from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from peneira.llm import queries
from peneira.llm.neighbours import (
    QuantisedVectors,
    nearest_neighbours,
    iter_inner_product_bounds,
)
from tests.llm.corpora import table
from tests.support import create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_neighbours_brute_force(query_rows, rows, k):
    for query_id, query in query_rows:
        scored = [
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_inner_product_bounds_hold_at_any_scale(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_t(2, (200, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (200, 1)
    )
    quantised = QuantisedVectors.of(vectors)
    [(_, lower, upper)] = iter_inner_product_bounds(quantised, quantised)
    products = vectors @ vectors.T / quantised.scales[:, None]
    assert (lower <= products).all() and (products <= upper).all()


def test_inner_product_bounds_prune_most_candidates():
    quantised = QuantisedVectors.of(np.random.default_rng(0).normal(size=(1000, 64)))
    [(_, lower, upper)] = iter_inner_product_bounds(quantised, quantised)
    assert (upper >= np.sort(lower, axis=1)[:, [-20]]).sum(axis=1).mean() < 40


def test_nearest_embeddings_query_has_full_recall(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in table(medium_dir, "embeddings")
    ]
    expected = find_neighbours_brute_force(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    assert collect_sorted(queries.nearest_embeddings(spark, medium_dir)) == sorted(
        expected
    )


def test_matches_brute_force_with_many_tiles_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    result = nearest_neighbours(
        create_df(spark, EMBEDDINGS_SCHEMA, rows[::7]),
        create_df(spark, EMBEDDINGS_SCHEMA, rows),
        5,
        block_components=400,
    )
    assert collect_sorted(result) == sorted(
        find_neighbours_brute_force(rows[::7], rows, 5)
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [0.5, 4.0]),
        (3, [0.25, 9.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    rows += [(None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    vectors = create_df(
        spark,
        f"{EMBEDDINGS_SCHEMA}, id string, score int",
        [(*row, "x", 0) for row in rows],
    )
    expected = [
        (1, 1, 3, 0.5),
        (1, 2, 2, -2.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, 0.5),
    ]
    assert collect_sorted(nearest_neighbours(vectors, vectors)) == expected
    assert collect_sorted(nearest_neighbours(vectors, vectors.limit(0))) == []
    assert collect_sorted(nearest_neighbours(vectors.limit(0), vectors)) == []
