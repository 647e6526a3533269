import math
import zlib
from itertools import combinations

import numpy as np
import pytest

from peneira.llm import queries
from peneira.llm.language_id import LanguageModel, _WordLikelihoods, _estimate_mixtures
from tests.llm.corpora import documents, table, split_words
from tests.support import evaluate_column_function, create_df


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return LanguageModel.train(
        queries.read_table(spark, medium_dir, "documents").where("doc_id >= 200")
    )


@pytest.fixture(scope="module")
def unseen_words(medium_dir):
    rows = [row for row in table(medium_dir, "documents") if row["doc_id"] < 200]
    lines = [
        (row["lang"], line)
        for row in rows
        for line in row["text"].split("\n")
        if len(set(split_words(line))) > 40
    ]
    alpha_words = [
        (lang, word)
        for lang, line in lines
        for word in split_words(line)
        if word.isalpha()
    ]
    return {
        code: [word for lang, word in alpha_words if lang == code]
        for code in ("de", "en", "es", "fr")
    }


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(medium_dir, "documents")}
    preds = queries.language_id(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in preds
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in preds if row.held_out]
    assert len(preds) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_recovers_mixtures_without_spurious_languages(spark, model, unseen_words):
    mixtures = [
        {"es": 400},
        {"fr": 280, "en": 120},
        {"de": 200, "es": 130, "fr": 70},
        {"en": 399, "de": 1},
    ]
    texts = [
        " ".join(
            word
            for lang, count in mixture.items()
            for word in unseen_words[lang][:count]
        )
        for mixture in mixtures
    ]
    for mixture, actual in zip(
        mixtures, evaluate_column_function(spark, model.identify, texts)
    ):
        expected = {lang: count / 400 for lang, count in mixture.items() if count > 1}
        assert dict(actual.mixture) == pytest.approx(expected, abs=0.05)
        assert (actual.language, actual.score) == pytest.approx(
            tuple(actual.mixture[0])
        )


def fit_mixture_brute_force(likelihoods, counts):
    """Run 300 plain EM iterations per language subset and return the weights with the best penalised likelihood."""

    def fit_subset(languages):
        weights = [(language in languages) / len(languages) for language in range(3)]
        for _ in range(300):
            marginals = [
                sum(weight * p for weight, p in zip(weights, word))
                for word in likelihoods
            ]
            ratios = [
                [n * p / total for p in word]
                for word, n, total in zip(likelihoods, counts, marginals)
            ]
            weights = [
                weight * sum(column) / sum(counts)
                for weight, column in zip(weights, zip(*ratios))
            ]
        penalty = 8 + 0.05 * sum(counts) + 0.5 * math.log(sum(counts))
        return (
            sum(n * math.log(total) for n, total in zip(counts, marginals))
            - len(languages) * penalty,
            weights,
        )

    return max(
        fit_subset(languages)
        for size in (1, 2, 3)
        for languages in combinations(range(3), size)
    )[1]


@pytest.mark.parametrize("likeness", [0.01, 0.3])
def test_mixture_weights_and_language_sets_match_brute_force(likeness):
    """Each of three words is typical of one language. With the more similar languages, EM takes dozens of steps."""
    likelihoods = np.where(np.eye(3), 1, likeness).astype(np.float32)
    counts = [
        (900, 1, 1),
        (600, 400, 1),
        (400, 330, 270),
        (2, 1, 1),
        (1, 80, 920),
        (30, 1, 20),
        (700, 1, 300),
    ]
    batch = _WordLikelihoods(
        np.tile(likelihoods, len(counts)),
        np.float32(counts).ravel(),
        np.full(len(counts), 3),
    )
    for actual, word_counts in zip(_estimate_mixtures(batch, np.zeros(3))[0].T, counts):
        expected = fit_mixture_brute_force(likelihoods.tolist(), word_counts)
        assert actual == pytest.approx(expected, abs=0.005) and list(actual > 0) == [
            weight > 0 for weight in expected
        ]


def test_handles_non_alphabetic_unseen_script_and_very_long_texts(
    spark, model, unseen_words
):
    mostly_german_text = " ".join(
        unseen_words["en"][:1_000] * 100 + unseen_words["de"][:1_000] * 400
    )
    *non_alpha_preds, unseen_script_pred, long_text_pred = evaluate_column_function(
        spark,
        model.identify,
        [None, "", " \n", "12 + 3 😀 \u0301", "漢字", mostly_german_text],
    )
    assert non_alpha_preds == [("und", 0.0, [])] * 4
    assert (
        unseen_script_pred.language in model.languages
        and unseen_script_pred.score < 0.9
    )
    assert long_text_pred.language == "de" and long_text_pred.score == pytest.approx(
        0.8, abs=0.05
    )


def test_handles_invalid_training_rows_and_ties(spark):
    rows = [
        ("abc", "yy", 1),
        ("abc", "xx", 1),
        ("zzz", None, 1),
        (None, "null text", 1),
        ("123", "no letters", 1),
    ]
    docs = create_df(spark, "text string, lang string, language int", rows * 2)
    model = LanguageModel.train(docs)
    assert model.languages == ["xx", "yy"]
    assert evaluate_column_function(spark, model.identify, ["abc"]) == [
        ("xx", 0.5, [("xx", 1.0)])
    ]
    assert documents(spark, []).select(model.identify("text")).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    assert evaluate_column_function(
        spark, LanguageModel.train(documents(spark, [])).identify, ["words"]
    ) == [("und", 0.0, [])]
