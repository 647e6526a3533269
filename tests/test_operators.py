"""Test the generic operators against brute-force results on skewed inputs (one key has at least a third of the rows)."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peneira.operators import columns, similarity
from peneira.operators.components import connected_components
from peneira.operators.conform import accepted, conform, rejected
from peneira.operators.grouping import top_per_group
from peneira.operators.inference import with_inferred_types
from peneira.operators.ordered import (
    OrderedGroups,
    as_of_join,
    exact_median,
    next_non_null,
    previous_non_null,
    total_after,
    total_before,
)
from peneira.operators.similarity import fuzzy_join, fuzzy_self_join
from peneira.operators.sizes import fits_broadcast
from peneira.operators.skew import find_hot_keys, join_many_to_many, lookup
from peneira.session import temporary_settings
from tests import plain_python
from tests.support import assert_rows, create_df, get_executed_plan, collect_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _generate_skewed_keys(rng, n):
    return [
        rng.choice(["hot", "hot", None, f"key{rng.randrange(40)}"]) for _ in range(n)
    ]


def _max_partition_size(df):
    return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())


def test_column_operators(spark):
    left_df = create_df(
        spark,
        "`row.no` int, name string, score double",
        [(1, "a", float("nan")), (2, "a", float("nan"))],
    )
    right_df = create_df(spark, "city string, name string", [("x", "b")])
    union_df = columns.distinct_rows(
        columns.union_by_name(columns.drop_by_position(left_df, 0), right_df)
    )
    renamed_df = columns.rename_columns(
        columns.drop_if_present(union_df, "_id"), {"city": "cidade", "absent": "x"}
    )
    assert renamed_df.columns == ["name", "score", "cidade"]
    assert_rows(columns.nans_to_null(renamed_df), [("a", None, None), ("b", None, "x")])
    assert_rows(columns.select_or_null(right_df, ["absent", "name"]), [(None, "b")])
    with pytest.raises(AnalysisException):
        columns.select_ordered(right_df, ["absent"])


def test_conform_matches_trimmed_column_names_and_reports_rejection_reasons(spark):
    schema = StructType.fromDDL(
        "city string, n bigint, day date, tags string, absent double"
    )
    raw_rows = [(["é"], "7", "a", None), (None, "x", "b", "?")]
    checked_df = conform(
        create_df(
            spark, "tags array<string>, n string, `city ` string, day string", raw_rows
        ),
        schema,
    )
    assert accepted(checked_df).dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_rows(accepted(checked_df), [("a", 7, None, '["é"]', None)])
    assert_rows(
        rejected(checked_df),
        [(None, "n is no bigint; day is no date", '{"n":"x","city ":"b","day":"?"}')],
    )


def test_types_are_inferred_from_all_values(spark):
    raw_rows = [("1", "1", "True", "1", "NA"), ("N/A", "2.5", "false", "x", None)]
    typed_df = with_inferred_types(
        create_df(spark, "a string, b string, c string, d string, e string", raw_rows)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_rows(typed_df, [(1, 1.0, True, "1", None), (None, 2.5, False, "x", None)])


def test_lookup_salts_hot_and_null_keys(spark, as_if_large):
    keys = _generate_skewed_keys(random.Random(1), 2_000)
    df = create_df(spark, "id int, key string", enumerate(keys))
    values = {"hot": 0, "key1": 1, "unused": 2}
    lookup_df = create_df(spark, "key string, value int", [*values.items(), (None, 3)])
    assert len(find_hot_keys(df, ["key"])) == 2
    with temporary_settings(spark, NO_COALESCING):
        joined_df = lookup(df, lookup_df, ["key"], spread_by=["id"])
        assert_rows(
            joined_df,
            [(key, row_id, values.get(key)) for row_id, key in enumerate(keys)],
        )
        assert _max_partition_size(joined_df) < keys.count("hot") * 0.75


def test_lookup_broadcasts_only_within_threshold(spark):
    df = spark.range(100)
    lookup_df = spark.range(100).withColumn("value", F.lit(1))
    assert "Broadcast" in get_executed_plan(
        lookup(df, lookup_df, ["id"], spread_by=["id"])
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_executed_plan(
            lookup(df, lookup_df, ["id"], spread_by=["id"])
        )


def test_lookup_skips_broadcast_when_size_estimate_is_near_threshold(spark):
    lookup_df = spark.range(1_000).select(
        "id", F.sha2(F.col("id").cast("string"), 512).alias("wider_than_assumed")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        assert fits_broadcast(lookup_df)
        assert "Broadcast" not in get_executed_plan(
            lookup(spark.range(100), lookup_df, ["id"], spread_by=["id"])
        )


def test_running_values_carry_across_chunks_of_skewed_groups(spark, as_if_large):
    rng = random.Random(2)
    keys = _generate_skewed_keys(rng, 900)
    rows = [
        (key, position, rng.randrange(9) if rng.random() < 0.02 else None)
        for position, key in enumerate(keys)
    ]
    groups = OrderedGroups.of(
        create_df(spark, "key string, at int, value int", rows), ["key"], ["at"]
    )
    value = F.col("value")
    result = groups.with_running(
        a=previous_non_null(value),
        b=next_non_null(value),
        c=total_before(value),
        d=total_after(value),
    )

    def build_expected_row(key, position, value):
        non_null = [
            (pos, v) for other_key, pos, v in rows if other_key == key and v is not None
        ]
        before = [v for pos, v in non_null if pos < position]
        after = [v for pos, v in non_null if pos > position]
        return (
            key,
            position,
            value,
            before[-1] if before else None,
            after[0] if after else None,
            sum(before),
            sum(after),
        )

    assert_rows(result.rows, [build_expected_row(*row) for row in rows])
    assert (
        max(
            size
            for *_, size in groups.chunked.drop("at", "value")
            .groupBy("key", "_chunk")
            .count()
            .collect()
        )
        < 150
    )


def test_as_of_join_matches_latest_event_at_or_before_each_row(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (row_id, key, rng.choice([None, *range(6)]))
        for row_id, key in enumerate(_generate_skewed_keys(rng, 400))
    ]
    events = [
        (key, rng.randrange(1, 6), event_id)
        for event_id, key in enumerate(_generate_skewed_keys(rng, 150))
    ]

    def get_latest_event(key, as_of):
        candidates = [
            event[1:]
            for event in events
            if None not in (key, as_of) and event[0] == key and event[1] <= as_of
        ]
        return max(candidates, default=(None, None))

    left_df = create_df(spark, "id int, key string, at int", rows)
    right_df = create_df(spark, "key string, since int, no int", events)
    joined_df = as_of_join(left_df, right_df, "key", ("at", "id"), ("since", "no"))
    assert_rows(joined_df, [(*row, *get_latest_event(*row[1:])) for row in rows])


def test_exact_median(spark, as_if_large):
    rng = random.Random(4)
    groups = defaultdict(list)
    for key in _generate_skewed_keys(rng, 1_000):
        groups[key].append(rng.randrange(400) / 8)
    counts = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    medians_df = exact_median(
        create_df(spark, "key string, value double, n bigint", counts),
        ["key"],
        "value",
        "n",
        "median",
    )
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2),
        ["key"],
        [F.desc("id")],
        2,
        "place",
    )
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "WindowGroupLimit" in get_executed_plan(top_df).split("Exchange")[-1]


def test_connected_components_on_path_star_and_random_graphs_across_partitions(
    spark, as_if_large
):
    rng = random.Random(5)
    edges = [
        *((node, node + 1) for node in range(1_500)),
        *((2_000, leaf) for leaf in range(2_001, 3_000)),
        *(
            (rng.randrange(4_000, 4_300), rng.randrange(4_300, 4_600))
            for _ in range(300)
        ),
    ]
    with temporary_settings(spark, NO_COALESCING):
        components_df = connected_components(
            create_df(spark, "a int, b int", [*edges, (None, 1), (9_000, 9_000)])
        )
    members = defaultdict(list)
    for node, component in collect_rows(components_df):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, plain_python.find_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


def _generate_words(rng, n):
    """Generate distinct short words from a small alphabet, adding a long common prefix to about half of them."""
    suffixes = ["".join(rng.choices("abé🙂", k=rng.randrange(8))) for _ in range(n)]
    return sorted({rng.choice(["", "maria da "]) + suffix for suffix in suffixes})


def test_join_with_hot_keys_on_both_sides_returns_each_pair_once(spark, as_if_large):
    left = list(enumerate(["both"] * 20 + ["left"] * 20 + ["right", "lone", None]))
    right = list(enumerate(["both"] * 15 + ["right"] * 25 + ["left", None]))
    dfs = create_df(spark, "a int, key string", left), create_df(
        spark, "b int, key string", right
    )
    expected = [
        (left_key, a, b)
        for a, left_key in left
        for b, right_key in right
        if left_key and left_key == right_key
    ]
    assert_rows(join_many_to_many(*dfs, ["key"], ("a", "b")), expected)


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(1, 3), (2, 20), (2, 1_000)])
def test_fuzzy_self_join_finds_all_matches_regardless_of_bucket_size(
    spark, max_distance, bucket_size
):
    rng = random.Random(6)
    rows = [(rng.choice([0, 0, 1]), word) for word in _generate_words(rng, 300)]
    pairs_df = fuzzy_self_join(
        create_df(spark, "day int, word string", rows),
        "word",
        max_distance,
        ["day"],
        bucket_size,
    )
    same_day_pairs = [
        (a, b) for a, b in itertools.combinations(rows, 2) if a[0] == b[0]
    ]
    scored_pairs = [
        (a, b, plain_python.edit_distance(a[1], b[1])) for a, b in same_day_pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] <= max_distance]
    assert_rows(
        pairs_df.selectExpr("least(left, right)", "greatest(left, right)", "distance"),
        expected,
    )


def test_fuzzy_join_finds_all_matches_between_two_tables(spark):
    rng = random.Random(7)
    left = _generate_words(rng, 150)
    right = _generate_words(rng, 150)
    pairs_df = fuzzy_join(
        *(create_df(spark, "word string", zip(side)) for side in (left, right)),
        "word",
        2,
        bucket_size=10,
    )
    scored_pairs = [
        ((a,), (b,), plain_python.edit_distance(a, b)) for a in left for b in right
    ]
    assert_rows(pairs_df, [pair for pair in scored_pairs if pair[2] <= 2])


@pytest.mark.parametrize("n_names", [65, 100, 1_000])
def test_fuzzy_self_join_bounds_candidate_count_for_near_duplicate_names(
    spark, monkeypatch, n_names
):
    """Each name substitutes one unique character into the base, so two are one edit apart if the positions match."""
    base = "maria aparecida conceicao dos santos lima"
    names = [
        (n, base[: n % 41] + chr(0x4E00 + n) + base[n % 41 + 1 :])
        for n in range(n_names)
    ]
    candidate_dfs = []
    original_verify = similarity._verified
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda df, *args: candidate_dfs.append(df) or original_verify(df, *args),
    )
    pairs_df = fuzzy_self_join(create_df(spark, "n int, name string", names), "name", 2)

    expected = [
        (a, b, 1 if a % 41 == b % 41 else 2)
        for a, b in itertools.combinations(range(n_names), 2)
    ]
    actual = pairs_df.selectExpr(
        "least(left.n, right.n) a", "greatest(left.n, right.n) b", "distance"
    ).toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == expected
    assert candidate_dfs[0].count() <= 4 * len(expected)


def test_drop_by_position_keeps_other_column_with_same_name(spark):
    df = columns.drop_by_position(spark.sql("select 1 as cep, 2 as x, 3 as CEP"), 0)
    assert (df.columns, tuple(df.first())) == (["x", "CEP"], (2, 3))
