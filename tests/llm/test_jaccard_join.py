import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peneira.llm import jaccard_join, prefix_tree, queries
from peneira.llm.corpus import stored
from peneira.llm.jaccard_join import drop_near_duplicates, compute_similarity_classes
from peneira.llm.jaccard_tiles import TiledJoin
from peneira.llm.shingles import neighbour_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    split_words,
)
from tests.support import assert_rows, create_df, get_executed_plan


def get_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def jaccard_join_brute_force(rows, width, percent):
    sets = [get_shingles(text, width) for _, text in rows]
    groups, degrees = [{n} for n in range(len(rows))], [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if is_similar(sets[left], sets[right], percent):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if groups[left] is not groups[right]:
                merged = groups[left] | groups[right]
                groups = [
                    merged if n in merged else group for n, group in enumerate(groups)
                ]
    labels = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), label, deg)
        for row, shingles, label, deg in zip(rows, sets, labels, degrees)
    ]


def generate_near_duplicates(count, length=60):
    """Yield copies of one text with up to five edits each, some shared, so many pairs fall near the threshold."""
    rng = random.Random(count)
    for copy_index in range(count):
        words = generate_words("base", length)
        for edit in range(rng.randint(0, 5)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["shared"], [f"own{copy_index}.{edit}"]]
            )
        yield " ".join(words)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2), st.integers(1, 3)
        ),
        max_size=25,
    ),
    st.sampled_from([30, 50, 80, 100]),
)
def test_tile_link_counts_match_brute_force(rows, percent):
    """Each row is (shared tokens, number of tokens unique to it, join side): 1 = build, 2 = probe, 3 = both."""
    tile = pa.table(
        {
            "node": pa.array(range(len(rows)), pa.int64()),
            "size": pa.array(
                [len(tokens) + n_unique for tokens, n_unique, _ in rows], pa.int64()
            ),
            "weight": pa.array([1 + n % 3 for n in range(len(rows))], pa.int64()),
            "tokens": pa.array(
                [sorted(tokens) for tokens, *_ in rows], pa.list_(pa.int64())
            ),
            "stored": pa.array([side != 2 for *_, side in rows], pa.bool_()),
            "probing": pa.array([side != 1 for *_, side in rows], pa.bool_()),
        }
    )
    token_sets = [
        tokens | {(n, i) for i in range(n_unique)}
        for n, (tokens, n_unique, _) in enumerate(rows)
    ]
    expected = {}
    for left, right in combinations(range(len(rows)), 2):
        if rows[left][2] | rows[right][2] == 3 and is_similar(
            token_sets[left], token_sets[right], percent
        ):
            expected[left] = expected.get(left, 0) + 1 + right % 3
            expected[right] = expected.get(right, 0) + 1 + left % 3
    assert {
        row["node"]: row["links"]
        for row in prefix_tree.join_tile(tile, percent).to_pylist()
    } == expected


@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30), max_size=4))
def test_each_differing_shingle_removes_at_most_one_neighbour_pair(hashes, differences):
    left, right = (
        set(neighbour_pairs(np.array(sorted(x), np.int64)))
        for x in (hashes, hashes ^ differences)
    )
    assert len(left - right) <= len(differences)


def test_query_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(small_dir, "documents")]
    assert_rows(
        queries.jaccard_join(spark, small_dir), jaccard_join_brute_force(rows, 3, 90)
    )


def test_handles_edge_case_rows_and_pairs_exactly_at_threshold(spark):
    short = generate_words(1, 12)
    long = generate_words(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two words",
        "two\twords",
        "É um",
        "é um",
        *map(" ".join, (long, long[900:])),
    ]
    texts += map(" ".join, (short, short[:-1], short[:-2]))
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "nameless"),
        (None, "nameless"),
        (3, "one"),
        (3, "other"),
        (0, None),
    ]
    extended_rows = [(*row, "x", 1, 2) for row in rows]
    docs = create_df(
        spark,
        "doc_id bigint, text string, key string, size int, component_id int",
        extended_rows,
    )
    assert_rows(
        compute_similarity_classes(docs, width=3, percent=90),
        jaccard_join_brute_force(rows, 3, 90),
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_tiling_large_near_duplicate_cluster_preserves_all_links(
    spark, as_if_large, count_links
):
    chain = generate_words("chain", 400)
    texts = [
        *generate_near_duplicates(240),
        *(" ".join(chain[start : start + 60]) for start in range(0, 300, 5)),
    ]
    actual = compute_similarity_classes(
        documents(spark, texts), 3, 80, count_links, tile_load=4_000
    )
    assert_rows(
        actual,
        [
            row[: 3 + count_links]
            for row in jaccard_join_brute_force(list(enumerate(texts)), 3, 80)
        ],
    )


def test_spanning_links_of_large_cluster_take_linear_work_in_small_tiles(
    spark, monkeypatch
):
    rows = [
        (
            n,
            100,
            1,
            [token for token in range(102) if token not in (n % 50, 50 + n // 50)],
        )
        for n in range(2_000)
    ]
    sets = create_df(
        spark, "node bigint, size bigint, weight bigint, tokens array<bigint>", rows
    )
    tile_sizes, original_join = [], TiledJoin._joined

    def record_tile_sizes(join, assignments):
        tiles = (
            assignments.selectExpr("home", "inline(seats)")
            .groupBy("home", "block", "column")
            .count()
        )
        tile_sizes.extend(row["count"] for row in tiles.collect())
        return original_join(join, assignments)

    monkeypatch.setattr(TiledJoin, "_joined", record_tile_sizes)
    links = TiledJoin(sets, 90, tile_load=18_000).spanning_links()
    assert links.select("node").distinct().count() == len(rows)
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 4 * len(rows)


def test_deduplication_keeps_one_row_per_class_with_all_columns(spark):
    words = generate_words(3, 100)
    rows = [
        (5, " ".join(words), "a"),
        (2, " ".join(words[3:]), "b"),
        (None, " ".join(words), "c"),
        (7, None, "d"),
    ]
    rows += [
        (8, "", "e"),
        (9, "", "f"),
        (4, "twice the same", "g"),
        (4, "twice the same", "g"),
        (4, "not so", "h"),
    ]
    deduplicated = drop_near_duplicates(
        create_df(spark, "doc_id bigint, text string, row string", rows)
    )
    assert sorted(row["row"] for row in deduplicated.collect()) == list("bdefgh")


@pytest.mark.parametrize("percent", [80, 90])
def test_shingling_uses_at_most_one_python_worker_per_task(spark, monkeypatch, percent):
    plans = []
    monkeypatch.setattr(
        jaccard_join,
        "stored",
        lambda df: plans.append(get_executed_plan(df)) or stored(df),
    )
    docs = documents(spark, [" ".join(generate_words(seed, 40)) for seed in (1, 1, 2)])
    assert drop_near_duplicates(docs, percent=percent).count() == 2
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
