from collections import Counter
from fractions import Fraction

import pytest

from peneira.llm import queries
from peneira.llm.mixing import plan_mix
from tests.llm.corpora import documents, uses_python_udf, table, split_words
from tests.support import create_df, get_executed_plan, collect_rows


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped := [name for name in weights if allocations[name] > 3 * sizes[name]]
        ):
            return targets | allocations
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(usage, rows):
    sizes = Counter()
    sampled_words = Counter()
    actual = usage.collect()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    for row in actual:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_query_meets_word_count_target_for_each_source(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in table(medium_dir, "documents")
    ]
    usage = queries.source_mix(spark, medium_dir)
    assert_meets_targets(usage, rows)
    assert not uses_python_udf(usage)


def test_handles_epoch_caps_edge_case_rows_and_source_skew(spark, as_if_large):
    rows = [(n, "w " * (1 + n % 50), "hot") for n in range(400)] + [
        (400 + n, "w " * 9 * n, f"s{n}") for n in range(30)
    ]
    rows += [
        (None, "a b", None),
        (None, "a b", None),
        (1, None, "Z"),
        (2, "", ""),
        (3, "x y", "😀"),
        (4, "x", "\uffff"),
    ]
    rows += [(5, "w " * 200_000, "long")]
    docs = create_df(
        spark,
        "doc_id bigint, text string, source string, size int, row int",
        [(*row, 0, 0) for row in rows],
    )
    assert_meets_targets(plan_mix(docs, (5, 2, 1)).usage(), rows)


def test_sequence_is_balanced_contiguous_and_independent_of_partitioning(spark):
    docs = documents(
        spark, ["w " * (5 + n % 40) for n in range(900)], source=lambda n: "abcd"[n % 4]
    )
    weights = {"a": 6, "b": 3, "c": 1}
    segments = sorted(collect_rows(plan_mix(docs, weights, block_words=32).sequence()))
    assert segments == sorted(
        collect_rows(plan_mix(docs.repartition(5), weights, block_words=32).sequence())
    )

    sizes = Counter()
    source_by_slot = {}
    epochs = Counter()
    for slot, offset, source, _, epoch, _, n_words in segments:
        assert (
            offset == sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
            and epoch >= epochs[source]
        )
        sizes[slot], epochs[source] = offset + n_words, epoch
    assert list(sizes) == list(range(len(sizes))) and sum(
        size != 32 for size in sizes.values()
    ) <= len(weights)

    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * weight / 10) < 5
            for name, weight in weights.items()
        )


def test_slots_follow_van_der_corput_sequence_over_cumulative_weights(spark):
    weights = {"a": 50, "b": 30, "c": 19, "d": 1}
    docs = documents(spark, ["w " * 10] * 100, source=lambda n: "abcd"[n % 4])
    slots = plan_mix(docs, weights, block_words=10).sequence().select("slot", "source")

    # The 100 blocks occupy the first 100 of 128 bins. Points in the remaining bins are skipped.
    points = [
        sum(Fraction(n >> bit & 1, 2 << bit) for bit in range(7)) for n in range(128)
    ]
    bins = "".join(source * n_blocks for source, n_blocks in weights.items())
    assert sorted(collect_rows(slots)) == list(
        enumerate(bins[int(128 * point)] for point in points if 128 * point < 100)
    )


def test_whole_documents_are_upsampled_or_downsampled(spark, as_if_large):
    rows = [(n, "w " * 10, "large", "k") for n in range(18)] + [
        (None, "w " * 10, "small", "k")
    ] * 2
    docs = create_df(
        spark, "doc_id bigint, text string, source string, key string", rows
    )
    mixed = plan_mix(docs, {"large": 1, "small": 1}).whole_documents()
    row_counts = Counter(collect_rows(mixed))
    assert mixed.columns == docs.columns and row_counts.pop(rows[-1]) == 6
    assert list(row_counts.values()) == [1] * 14 and set(row_counts) <= set(rows)
    assert "hashpartitioning(cast(key" not in get_executed_plan(mixed)


def test_handles_empty_input_and_null_text(spark):
    assert plan_mix(documents(spark, []), (5, 2, 1)).usage().collect() == []
    assert collect_rows(plan_mix(documents(spark, [None]), (5, 2, 1)).usage()) == [
        (0, 0, 0, 0.0, 0, None)
    ]
