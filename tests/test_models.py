"""Tests for model quality, with holdout metrics recomputed in plain Python. The applicants built here are synthetic."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from peneira.plans.models import education_area, linking, outcomes, segments
from peneira.plans.models.training import LinearModel, ModelStore, compute_roc_auc
from peneira.plans.reports.selection import read_applications
from peneira.records.sql import APPLICATIONS
from tests.plain_python import area_under_roc
from tests.support import assert_rows, create_df, fetch_sql_rows

DAY = dt.date(2024, 1, 1)


def _split(rows, label_col):
    assert 0.15 < statistics.mean(row.held_out for row in rows) < 0.25
    labelled = [row for row in rows if row[label_col] is not None]
    return [row for row in labelled if not row.held_out], [
        row for row in labelled if row.held_out
    ]


def test_education_area_model_beats_course_lookup_baseline(spark, medium_dir):
    rows = education_area.predict_education_area(spark, medium_dir).collect()
    training, held_out = _split(rows, "areaFormacao")
    areas_by_course = defaultdict(list)
    for row in training:
        areas_by_course[row.cursoFormacao].append(row.areaFormacao)
    areas = [row.areaFormacao for row in training]
    mode_by_course = {
        row.cursoFormacao: statistics.mode(areas_by_course[row.cursoFormacao] or areas)
        for row in held_out
    }
    baseline = statistics.mean(
        mode_by_course[row.cursoFormacao] == row.areaFormacao for row in held_out
    )
    assert statistics.mean(
        row.predicted_area == row.areaFormacao for row in held_out
    ) >= max(baseline, 0.88)
    assert {row.predicted_area for row in rows} <= set(areas)
    assert not {row.person_no for row in training} & {row.person_no for row in held_out}


def test_technical_score_model_beats_linear_regression_on_logic_score(
    spark, medium_dir
):
    rows = outcomes.impute_technical_score(spark, medium_dir).collect()
    training, held_out = _split(rows, "actual")
    fit = statistics.linear_regression(
        [row.mediaTesteLogico for row in training], [row.actual for row in training]
    )
    actual = [row.actual for row in held_out]
    baseline = math.dist(
        actual, [fit.slope * row.mediaTesteLogico + fit.intercept for row in held_out]
    )
    assert math.dist(actual, [row.estimate for row in held_out]) <= 0.95 * baseline
    assert all(0 <= row.estimate <= 10 for row in rows)


def test_approval_probabilities_rank_well_and_are_calibrated_and_reproducible(
    spark, medium_dir, folder
):
    columns = [outcomes.LOGIC_SCORE, "statusInscricao", *outcomes.APPLICANT_BACKGROUND]
    store = ModelStore(folder)
    rows = outcomes.approval_chances(
        read_applications(spark, medium_dir, columns), store
    ).collect()
    _, held_out = _split(rows, "approved")
    auc, baseline = (
        area_under_roc([(row.approved, row[score_col]) for row in held_out])
        for score_col in ("chance", columns[0])
    )
    assert auc >= baseline - 0.03
    assert abs(statistics.mean(row.chance - row.approved for row in held_out)) <= 0.08
    assert store.quality() == pytest.approx(
        {"auc": auc, "baseline_auc": baseline}, abs=0.001
    )
    assert_rows(outcomes.forecast_applicant_approval(spark, medium_dir), rows)


def test_dropout_model_auc_is_near_or_above_grade_baseline(spark, medium_dir):
    rows = outcomes.predict_student_dropout(spark, medium_dir).collect()
    graded = [row for row in _split(rows, "dropped")[1] if row.mean_grade is not None]
    baseline = area_under_roc([(row.dropped, -row.mean_grade) for row in graded])
    assert (
        area_under_roc([(row.dropped, row.risk) for row in graded]) >= baseline - 0.06
    )
    assert all(0 <= row.risk <= 1 for row in rows)


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_student_linkage_meets_precision_and_recall_thresholds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = linking.link_students_to_applicants(spark, data_dir).collect()
    _, held_out = _split(rows, "known_person")
    applicants = {
        person
        for (person,) in fetch_sql_rows(
            f"SELECT person_no FROM ({APPLICATIONS})", data_dir
        )
    }
    n_correct = sum(row.linked_person == row.known_person for row in held_out)
    assert n_correct >= 0.9 * sum(row.linked_person is not None for row in held_out)
    assert (
        n_correct >= 0.8 * sum(row.known_person in applicants for row in held_out) > 0
    )
    assert all(
        (
            row.confidence is None
            if row.linked_person is None
            else 0 <= row.confidence <= 1
        )
        for row in rows
    )


def _generate_random_words(count):
    rng = random.Random(count)
    return ["".join(rng.choices("abcdefghilmnoprstuv", k=12)) for _ in range(count)]


def test_education_area_model_handles_many_classes_and_unseen_spellings(spark, folder):
    courses = _generate_random_words(150)
    store = ModelStore(folder)
    examples = [
        {"cursoFormacao": course, "areaFormacao": f"field {n}"}
        for n, course in enumerate(courses)
    ]
    education_area.train_area_model(_create_applications_df(spark, examples), store)
    unseen_df = _create_applications_df(
        spark,
        [
            {**example, "cursoFormacao": example["cursoFormacao"] + "s"}
            for example in examples
        ],
    )
    assert (
        education_area.with_predicted_area(unseen_df, store)
        .where("predicted_area = areaFormacao")
        .count()
        == 150
    )


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    df = create_df(
        spark,
        "label boolean, score double",
        [(False, 0.500001), (True, 0.500002), (False, 0.500002)],
    )
    assert compute_roc_auc(df, "label", {"auc": df["score"]}) == {"auc": 0.75}


def _create_applications_df(spark, rows):
    base_ddl = "dataInscricao date, dataNascimento date, mediaTesteLogico double, mediaTesteTecnico double"
    string_cols = (
        "person_no",
        "statusInscricao",
        "cursoFormacao",
        "uf",
        *outcomes.APPLICANT_BACKGROUND,
    )
    applications = [
        {"person_no": str(person_no), "dataInscricao": DAY, **row}
        for person_no, row in enumerate(rows)
    ]
    return create_df(
        spark,
        ", ".join([base_ddl, *(f"{name} string" for name in string_cols)]),
        applications,
    )


@pytest.mark.parametrize(
    ("model", "score"),
    [
        (outcomes.approval_chances, "chance"),
        (outcomes.technical_score_estimates, "estimate"),
        (education_area.area_predictions, "predicted_area"),
    ],
)
def test_predictions_are_null_without_usable_training_data(spark, folder, model, score):
    df = _create_applications_df(
        spark,
        [{"mediaTesteLogico": 5.0, "statusInscricao": "Aprovado", "cursoFormacao": "X"}]
        * 9,
    )
    assert_rows(model(df, ModelStore(folder)).select(score), [(None,)] * 9)


def test_models_handle_constant_features_and_single_label(spark, folder):
    constant_fields = {
        "mediaTesteLogico": 5.0,
        "mediaTesteTecnico": 7.0,
        "cursoFormacao": "X",
        "areaFormacao": "Y",
    }
    df = _create_applications_df(
        spark,
        [
            {**constant_fields, "statusInscricao": status}
            for status in ("Aprovado", "Reprovado") * 9
        ],
    )
    assert_rows(
        outcomes.technical_score_estimates(df, ModelStore(folder / "a")).select(
            "estimate"
        ),
        [(7.0,)] * 18,
    )
    assert_rows(
        education_area.area_predictions(df, ModelStore(folder / "b")).select(
            "predicted_area"
        ),
        [("Y",)] * 18,
    )
    assert all(
        0.3 < row.chance < 0.7
        for row in outcomes.approval_chances(df, ModelStore(folder / "c")).collect()
    )


def test_logistic_regression_converges_on_nearly_separable_data(spark, folder):
    row_counts = {
        (1.0, 1.0, True): 2_000,
        (-1.0, -1.0, False): 5_000,
        (1.0, -1.0, True): 3,
        (0.5, -1.0, False): 1,
    }
    training_df = create_df(
        spark,
        "a double, b double, same boolean",
        [row for row, n in row_counts.items() for _ in range(n)],
    )
    model = LinearModel(["a", "b"], categories=(), label="same", binary=True)
    store = ModelStore(folder)
    model.train(training_df, store)
    unambiguous_rows = model.score(
        training_df.where("a = b").distinct(), store, "chance"
    ).collect()
    assert all(abs(row.chance - row.same) < 0.01 for row in unambiguous_rows)


def test_segmentation_recovers_known_clusters(spark, folder):
    young = {
        "dataNascimento": dt.date(2005, 1, 1),
        "mediaTesteLogico": 9.0,
        "escolaridade": "Médio",
        "uf": "sp",
    }
    older = {
        "dataNascimento": dt.date(1970, 1, 1),
        "mediaTesteLogico": 2.0,
        "escolaridade": "Superior",
        "uf": "BA",
    }
    profiles_df = segments.build_applicant_profiles(
        _create_applications_df(spark, [young] * 20 + [older] * 10)
    )
    store = ModelStore(folder)
    segments.train_segments(profiles_df, store, n_segments=2)
    summary_df = segments.summarize_segments(segments.with_segment(profiles_df, store))
    assert_rows(
        summary_df.select("n_people", "mean_age", "usual_uf"),
        [(20, 19.0, "SP"), (10, 54.0, "BA")],
    )


def test_segmentation_is_deterministic_and_assigns_each_applicant_once(spark, odd_dir):
    summary = segments.describe_applicant_segments(spark, odd_dir).collect()
    assert_rows(segments.describe_applicant_segments(spark, odd_dir), summary)
    sizes = [row.n_people for row in summary]
    assert len(sizes) == segments.N_SEGMENTS
    assert [(sum(sizes),)] == fetch_sql_rows(
        f"SELECT count(DISTINCT person_no) FROM ({APPLICATIONS})", odd_dir
    )
