"""Predict the field of study (area) from the course name.

The model has two parts. A course seen in training gets its most frequent area. Unseen spellings fall back to a
naive Bayes classifier over character n-grams, which tolerates typos and extra words. The classifier stores its
counts in an (n-gram, area) table and scores with a join and a sum, so it supports any number of areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.functions.missing import NOT_INFORMED
from peneira.operators.grouping import count_rows, most_frequent
from peneira.operators.skew import lookup
from peneira.plans.models.training import SCORE_DECIMALS, ModelStore, held_out
from peneira.plans.reports.selection import read_applications
from peneira.records.applications import APPLICATION_KEY
from peneira.session import run_concurrently
from peneira.sinks.parquet_table import ParquetTable
from peneira.workspace import materialize, new_scratch_location

COURSE, AREA = "cursoFormacao", "areaFormacao"
NGRAM_LENGTH = 5
SMOOTHING = 0.3


def _explode_char_ngrams() -> Column:
    """Explode the course name into one row per distinct character n-gram."""
    padded = F.concat(F.lit(" "), F.lower(COURSE), F.lit(" "))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))"), 1)
    return F.explode(F.array_distinct(ngrams)).alias("run")


def _save_most_frequent_areas(counts: DataFrame, store: ModelStore) -> None:
    known_courses = counts.groupBy(COURSE).agg(
        most_frequent(AREA, "n_rows").alias("usual_area")
    )
    ParquetTable(store.folder / "known_courses").replace(known_courses)
    area_counts = counts.groupBy(AREA).agg(F.sum("n_rows").alias("n_rows"))
    store.folder.create_json(
        "commonest_area.json", area_counts.agg(most_frequent(AREA, "n_rows")).first()[0]
    )


def _save_classifier(counts: DataFrame, store: ModelStore) -> None:
    # Unseen spellings are rare ones, so dampen the counts to keep very common courses from dominating.
    weighted = counts.withColumn("weight", F.sqrt("n_rows"))
    ngram_weights = ParquetTable(store.folder / "run_weights")
    ngrams = weighted.select(AREA, "weight", _explode_char_ngrams())
    ngram_weights.replace(
        ngrams.groupBy("run", AREA).agg(F.sum("weight").alias("weight"))
    )
    total_smoothing = SMOOTHING * ngram_weights.read().select("run").distinct().count()
    unseen_log_prob = F.log(SMOOTHING / (F.sum("weight") + total_smoothing)).alias(
        "log_unseen_run"
    )
    priors = weighted.groupBy(AREA).agg(F.log(F.sum("weight")).alias("log_prior"))
    ParquetTable(store.folder / "areas").replace(
        ngram_weights.read().groupBy(AREA).agg(unseen_log_prob).join(priors, AREA)
    )


def train_area_model(examples: DataFrame, store: ModelStore) -> None:
    """Compute and save the most frequent area, overall and per course, and the two classifier tables."""
    counts = materialize(count_rows(examples.dropna(subset=[AREA]), [COURSE, AREA]))
    run_concurrently(
        counts.sparkSession,
        lambda save: save(counts, store),
        [_save_classifier, _save_most_frequent_areas],
    )


def _predict_areas(courses: DataFrame, store: ModelStore) -> DataFrame:
    """Predict each course's ``likeliest_area`` among the areas that share an n-gram with it."""
    ngram_weights, areas = (
        ParquetTable(store.folder / name).read() for name in ("run_weights", "areas")
    )
    weighted_ngrams = lookup(
        courses.select(COURSE, _explode_char_ngrams()),
        ngram_weights,
        ["run"],
        spread_by=[COURSE],
    )
    matched_ngrams = materialize(weighted_ngrams.dropna(subset=AREA))
    gains = matched_ngrams.groupBy(COURSE, AREA).agg(
        F.sum(F.log1p(column("weight") / SMOOTHING)).alias("gain")
    )
    ngram_counts = matched_ngrams.groupBy(COURSE).agg(
        F.count_distinct("run").alias("n_runs")
    )
    score = F.round(
        F.expr("log_prior + n_runs * log_unseen_run + gain"), SCORE_DECIMALS
    )
    scored = lookup(gains, areas, [AREA], spread_by=[COURSE]).join(ngram_counts, COURSE)
    return scored.groupBy(COURSE).agg(
        most_frequent(AREA, score).alias("likeliest_area")
    )


def with_predicted_area(df: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``predicted_area`` from the saved model and ``baseline_area``, its prediction without the classifier."""
    default_area = F.lit((store.folder / "commonest_area.json").read_json()).cast(
        "string"
    )
    known_courses = ParquetTable(store.folder / "known_courses").read()
    courses = materialize(
        df.select(COURSE).distinct().join(known_courses, COURSE, "left")
    )
    predictions = courses.join(
        _predict_areas(courses.where("usual_area is null"), store), COURSE, "left"
    ).select(
        COURSE,
        F.coalesce("usual_area", "likeliest_area", default_area).alias(
            "predicted_area"
        ),
        F.coalesce("usual_area", default_area).alias("baseline_area"),
    )
    return lookup(df, materialize(predictions), [COURSE], spread_by=APPLICATION_KEY)


def area_predictions(applications: DataFrame, store: ModelStore) -> DataFrame:
    """Train the model, predict an area for every application with a course, and report holdout accuracy."""
    examples = materialize(
        applications.where(column(COURSE) != NOT_INFORMED).select(
            "*", held_out("person_no")
        )
    )
    train_area_model(examples.where("not held_out"), store)
    scored = with_predicted_area(examples, store)

    prediction_cols = {
        "accuracy": "predicted_area",
        "baseline_accuracy": "baseline_area",
    }
    metrics = [
        F.avg((column(prediction_col) == column(AREA)).cast("double")).alias(name)
        for name, prediction_col in prediction_cols.items()
    ]
    store.report(
        scored.where("held_out")
        .agg(F.count(AREA).alias("n_held_out"), *metrics)
        .first()
        .asDict()
    )
    return scored.select(*APPLICATION_KEY, COURSE, AREA, "held_out", "predicted_area")


def predict_education_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each applicant's field of study from their course, so missing values can be imputed."""
    return area_predictions(
        read_applications(spark, data_dir, [COURSE, AREA]),
        ModelStore(new_scratch_location(spark, "area")),
    )
