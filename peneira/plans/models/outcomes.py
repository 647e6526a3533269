"""Models that predict test scores, approvals and dropouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.plans.models.training import (
    LinearModel,
    ModelStore,
    compute_roc_auc,
    held_out,
)
from peneira.plans.reports.selection import read_applications
from peneira.plans.reports.cohorts import with_mean_grade
from peneira.records.applications import APPROVED, APPLICATION_KEY, REFUSED
from peneira.records.collections import (
    COMPLETED,
    DROPPED_OUT,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    STUDENTS,
    is_score_in_range,
)
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize, new_scratch_location

LOGIC_SCORE = "mediaTesteLogico"
APPLICANT_BACKGROUND = ("escolaridade", "conhecimentoIngles", "areaFormacao")
STUDENT_BACKGROUND = ("escolaridade", "nivelIngles", "IdBootcamp")

TECHNICAL_SCORE_MODEL = LinearModel(
    ["logic"], APPLICANT_BACKGROUND, label="actual", binary=False
)
APPROVAL_MODEL = LinearModel(
    ["logic"], APPLICANT_BACKGROUND, label="approved", binary=True, prior=4.0
)
DROPOUT_MODEL = LinearModel(
    ["grade", "has_grades", "graded_often", "children"],
    STUDENT_BACKGROUND,
    label="dropped",
    binary=True,
    prior=20.0,
)


def _clamp(
    value: Column, lower: float = LOWEST_SCORE, upper: float = HIGHEST_SCORE
) -> Column:
    """Clamp a value to the bounds so that an outlier, such as a mistyped 1000, cannot skew a model. Preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _binary_label(status_col: str, positive_value: str, negative_value: str) -> Column:
    return F.when(column(status_col) == positive_value, True).when(
        column(status_col) == negative_value, False
    )


def technical_score_estimates(applications: DataFrame, store: ModelStore) -> DataFrame:
    """Predict technical scores for applications with a valid logic score, and report RMSE against a logic-only fit."""
    actual = F.when(
        is_score_in_range("mediaTesteTecnico"), column("mediaTesteTecnico")
    ).alias("actual")
    valid_df = applications.where(is_score_in_range(LOGIC_SCORE))
    features_df = materialize(
        valid_df.select(
            "*", column(LOGIC_SCORE).alias("logic"), actual, held_out("person_no")
        )
    )
    train_df = features_df.where("not held_out")
    TECHNICAL_SCORE_MODEL.train(train_df, store)
    scored_df = TECHNICAL_SCORE_MODEL.score(features_df, store, "estimate").withColumn(
        "estimate", _clamp(column("estimate"))
    )

    slope, intercept = train_df.agg(
        F.regr_slope("actual", "logic"), F.regr_intercept("actual", "logic")
    ).first()
    predictions = {
        "rmse": column("estimate"),
        "baseline_rmse": column("logic") * F.lit(slope) + F.lit(intercept),
    }
    rmse_aggs = [
        F.sqrt(F.avg((pred - column("actual")) ** 2)).alias(name)
        for name, pred in predictions.items()
    ]
    store.report(
        scored_df.where("held_out")
        .agg(F.count("actual").alias("n_held_out"), *rmse_aggs)
        .first()
        .asDict()
    )
    return scored_df.select(
        *APPLICATION_KEY, LOGIC_SCORE, "actual", "held_out", "estimate"
    )


def impute_technical_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing technical test scores from the logic test, education, English level and field of study."""
    applications = read_applications(
        spark, data_dir, [LOGIC_SCORE, "mediaTesteTecnico", *APPLICANT_BACKGROUND]
    )
    return technical_score_estimates(
        applications, ModelStore(new_scratch_location(spark, "technical-score"))
    )


def approval_chances(applications: DataFrame, store: ModelStore) -> DataFrame:
    """Predict approval probability for applications with a logic score, and report AUC against that score alone."""
    approved = _binary_label("statusInscricao", APPROVED, REFUSED).alias("approved")
    logic = _clamp(column(LOGIC_SCORE)).alias("logic")
    features_df = materialize(
        applications.dropna(subset=[LOGIC_SCORE]).select(
            "*", logic, approved, held_out("person_no")
        )
    )
    APPROVAL_MODEL.train(features_df.where("not held_out"), store)
    scored_df = APPROVAL_MODEL.score(features_df, store, "chance")

    scores = {"auc": column("chance"), "baseline_auc": column("logic") / HIGHEST_SCORE}
    store.report(compute_roc_auc(scored_df.where("held_out"), "approved", scores))
    return scored_df.select(
        *APPLICATION_KEY, LOGIC_SCORE, "approved", "held_out", "chance"
    )


def forecast_applicant_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each application's approval probability after the logic test. The sum estimates the places needed."""
    applications = read_applications(
        spark, data_dir, [LOGIC_SCORE, "statusInscricao", *APPLICANT_BACKGROUND]
    )
    return approval_chances(
        applications, ModelStore(new_scratch_location(spark, "approval"))
    )


def predict_dropout_risk(
    students: DataFrame, grades: DataFrame, store: ModelStore
) -> DataFrame:
    """Predict current students' dropout risk from the raw collections, and report AUC against a mean-grade baseline."""
    current = STUDENTS.current(
        students, ["IdNotas", "statusNoBootcamp", "filhos", *STUDENT_BACKGROUND]
    )
    enriched_df = with_mean_grade(current, grades).select(
        "*",
        (_clamp(column("mean_grade")) - HIGHEST_SCORE / 2).alias("grade"),
        (column("n_grades") > 0).alias("has_grades"),
        _clamp(F.log1p("n_grades"), 0, 4).alias("graded_often"),
        _clamp(column("filhos"), 0, 5).alias("children"),
        _binary_label("statusNoBootcamp", DROPPED_OUT, COMPLETED).alias("dropped"),
        held_out("IdEstudante"),
    )
    features_df = materialize(enriched_df)
    DROPOUT_MODEL.train(features_df.where("not held_out"), store)
    scored_df = DROPOUT_MODEL.score(features_df, store, "risk")

    scores = {
        "auc": column("risk"),
        "baseline_auc": 0.5 - column("grade") / HIGHEST_SCORE,
    }
    store.report(
        compute_roc_auc(scored_df.where("held_out and has_grades"), "dropped", scores)
    )
    return scored_df.select("IdEstudante", "mean_grade", "dropped", "held_out", "risk")


def predict_student_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student's risk of dropping out from grades and background, so that staff can offer help."""
    tables = [read_raw(spark, data_dir, name) for name in ("students", "grades")]
    return predict_dropout_risk(
        *tables, ModelStore(new_scratch_location(spark, "dropout"))
    )
