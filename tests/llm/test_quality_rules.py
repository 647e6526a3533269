import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from peneira.llm import queries
from peneira.llm.quality_rules import RiskBound, binomial_cdf, calibrate_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    uses_python_udf,
    table,
    split_words,
)
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_text_with_symbols(seed, symbol_ratio):
    """Generate 40 words and append symbols to the given fraction of them."""
    return " ".join(
        word + "###" * (i < 40 * symbol_ratio)
        for i, word in enumerate(generate_words(seed, 40))
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (1, 1), (3, 200), (40, 900), (4_500, 19_000)]
    actual = (
        create_df(spark, "k bigint, n bigint", cases)
        .select(binomial_cdf(F.col("k"), F.col("n"), 0.25))
        .collect()
    )
    expected = [
        Fraction(sum(math.comb(n, i) * 3 ** (n - i) for i in range(k + 1)), 4**n)
        for k, n in cases
    ]
    assert [value for value, in actual] == pytest.approx(
        list(map(float, expected)), rel=1e-8, abs=0
    )


def test_computes_base_counts_for_unlabelled_edge_cases(spark):
    rng = random.Random(0)
    repeated_words = generate_words(0, 5) * 2
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx \nx\r\n#*$%&|<>@",
        "a b c " * 100_000,
    ]
    texts += [
        " ".join(repeated_words + generate_words(1, 40)),
        " ".join(repeated_words + generate_words(1, 39)),
        " ".join(generate_words(2, 100_000)),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "b\n"], k=rng.randint(4, 30)))
        for _ in range(100)
    ]
    rows = [*enumerate(texts), (None, "nameless"), (3, texts[3])]
    docs = create_df(
        spark,
        "doc_id bigint, text string, lang string, kept int, key int",
        [(*row, None, 1, 2) for row in rows],
    )
    rules = calibrate_rules(docs, create_df(spark, LABELS_SCHEMA, []))
    expected = [compute_base_counts(*row) for row in rows]
    assert_rows(
        rules.verdicts().select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert_rows(
        rules.kept_documents(),
        [(*row, None, 1, 2) for row, counts in zip(rows, expected) if not counts[-1]],
    )
    assert not uses_python_udf(rules.verdicts())


def test_calibrates_cutoffs_per_stratum(spark, as_if_large):
    """Symbols indicate low quality in the null stratum but not in "code"; "rare" has too few labels to calibrate."""
    rows, labels = [], [(None, 1), (-1, 0), (0, None)]
    for stratum, count, baseline_ratio in (
        (None, 600, 0.0),
        ("code", 600, 0.4),
        ("rare", 30, 0.0),
    ):
        for i in range(count):
            is_good = i % 5 > 0
            labels += [(len(rows), int(is_good))] * 2
            rows.append(
                (
                    len(rows),
                    generate_text_with_symbols(
                        len(rows), baseline_ratio + 0.4 * (not is_good)
                    ),
                    stratum,
                )
            )
        rows.append(
            (-100 - len(rows), generate_text_with_symbols("unlabelled", 0.4), stratum)
        )
    rules = calibrate_rules(
        create_df(spark, "doc_id bigint, text string, lang string", rows),
        create_df(spark, LABELS_SCHEMA, labels),
    )

    assert {
        row.lang for row in rules.kept_documents().where("doc_id < 0").collect()
    } == {"code", "rare"}
    cutoffs = rules.cutoffs().collect()
    assert {row.stratum for row in cutoffs} == {None, "code"}
    assert all(
        row.p_value <= 0.05 / 3 and row.n_rejected <= 0.01 * row.n_holdout
        for row in cutoffs
    )


def test_relaxes_cutoffs_until_holdout_meets_risk_bound(spark):
    """Low-quality texts dominate, so the best cutoff would reject 10% of good texts and exceed the risk bound."""
    rng = random.Random(1)
    symbol_ratios = [rng.uniform(0, 0.5) for _ in range(3_000)] + [
        rng.uniform(0.4, 0.6) for _ in range(12_000)
    ]
    docs = documents(
        spark, [generate_text_with_symbols(*pair) for pair in enumerate(symbol_ratios)]
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < 3_000)) for n in range(2_000, len(symbol_ratios))],
    )
    rules = calibrate_rules(
        docs, labels, RiskBound(false_rejection=0.05, confidence=0.99)
    )
    rejected_ids = [row.doc_id for row in rules.verdicts().where("NOT kept").collect()]
    assert rules.cutoffs().first().slack > 0
    assert (
        sum(n < 2_000 for n in rejected_ids) <= 0.05 * 2_000
        and sum(n >= 3_000 for n in rejected_ids) > 3_000
    )


def compute_rule_levels(text):
    _, n_words, n_chars, n_symbols, *_ = compute_base_counts(0, text)
    symbol_pct = math.ceil(100 * n_symbols / n_chars)
    return {
        "long_words": math.ceil(100 * n_chars / (25 * n_words)),
        "non_letters": symbol_pct,
        "symbols": symbol_pct,
    }


def find_cutoffs_brute_force(train, holdout, risk):
    initial_cutoffs = {}
    for rule in holdout[0]:
        distinct_levels = sorted({levels[rule] for levels, _ in train})
        candidates = [
            (
                sum(
                    -10 if is_good else 1
                    for levels, is_good in train
                    if levels[rule] > low
                ),
                (low + high) // 2,
            )
            for low, high in zip(distinct_levels, distinct_levels[1:])
        ]
        if max(candidates)[0] > 0:
            initial_cutoffs[rule] = max(candidates)[1]
    required_slacks = [
        max(0, *(levels[rule] - cutoff for rule, cutoff in initial_cutoffs.items()))
        for levels in holdout
    ]
    rejection_rate = Fraction(str(risk.false_rejection))
    calibrated = None
    for slack in sorted(set(required_slacks), reverse=True):
        n, n_rejected = len(required_slacks), sum(
            required_slack > slack for required_slack in required_slacks
        )
        p_value = sum(
            math.comb(n, k) * rejection_rate**k * (1 - rejection_rate) ** (n - k)
            for k in range(n_rejected + 1)
        )
        if p_value > 1 - risk.confidence:
            break
        calibrated = (
            {rule: cutoff + slack for rule, cutoff in initial_cutoffs.items()},
            slack,
            n,
            n_rejected,
        )
    return calibrated


def test_cutoffs_match_brute_force(spark):
    rng = random.Random(2)
    risk = RiskBound(false_rejection=0.08)
    symbol_ratios = [rng.uniform(0, 0.5) for _ in range(300)] + [
        rng.uniform(0.35, 0.6) for _ in range(3_000)
    ]
    docs = documents(
        spark, [generate_text_with_symbols(*pair) for pair in enumerate(symbol_ratios)]
    )
    rules = calibrate_rules(
        docs,
        create_df(
            spark, LABELS_SCHEMA, [(n, int(n < 300)) for n in range(len(symbol_ratios))]
        ),
        risk,
    )

    examples = docs.selectExpr(
        "text", "doc_id < 300", "pmod(xxhash64(text), 3) = 0"
    ).collect()
    train = [
        (compute_rule_levels(text), is_good)
        for text, is_good, is_train in examples
        if is_train
    ]
    holdout = [
        compute_rule_levels(text)
        for text, is_good, is_train in examples
        if is_good and not is_train
    ]
    actual = (
        rules.cutoffs().select("cutoffs", "slack", "n_holdout", "n_rejected").first()
    )
    assert (
        tuple(actual) == find_cutoffs_brute_force(train, holdout, risk)
        and actual.slack > 0
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        calibrate_rules(documents(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1)]))
        .verdicts()
        .collect()
        == []
    )


def test_quality_rules_query_keeps_good_and_rejects_low_quality_documents(
    spark, medium_dir
):
    result = queries.quality_rules(spark, medium_dir)
    rows = table(medium_dir, "documents")
    assert_rows(
        result.select(*BASE_COLUMNS),
        [compute_base_counts(row["doc_id"], row["text"]) for row in rows],
    )
    verdicts = {row.doc_id: row.kept for row in result.collect() if not row.base_failed}
    english_ids = {row["doc_id"] for row in rows if row["lang"] == "en"}
    labels = [
        (row["doc_id"], row["quality"])
        for row in table(medium_dir, "labels")
        if row["doc_id"] in verdicts
    ]
    good_verdicts = [verdicts[doc_id] for doc_id, quality in labels if quality]
    bad_verdicts = [
        verdicts[doc_id]
        for doc_id, quality in labels
        if not quality and doc_id in english_ids
    ]
    assert sum(good_verdicts) >= 0.98 * len(good_verdicts) and sum(
        bad_verdicts
    ) <= 0.2 * len(bad_verdicts)
