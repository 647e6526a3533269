"""Applicant segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.operators.columns import add_null_column
from peneira.operators.grouping import (
    unpivot_columns,
    count_rows,
    latest_by_key,
    most_frequent,
)
from peneira.plans.models.training import ModelStore, with_features
from peneira.plans.reports.selection import read_applications
from peneira.records.collections import is_score_in_range
from peneira.workspace import materialize, new_scratch_location

N_SEGMENTS = 6
PLAUSIBLE_AGES = (10, 100)
SCORES = ("mediaTesteLogico", "mediaTesteTecnico")
NUMERIC_FEATURES = ("age", *SCORES)
CATEGORICAL_FEATURES = ("escolaridade", "areaFormacao", "uf")


def build_applicant_profiles(applications: DataFrame) -> DataFrame:
    """Build one row per person from their latest application. Out-of-range ages and scores become null."""
    age = F.floor(F.months_between("dataInscricao", "dataNascimento") / 12).cast("int")
    return latest_by_key(applications, ["person_no"], ["dataInscricao"]).select(
        "person_no",
        F.when(age.between(*PLAUSIBLE_AGES), age).alias("age"),
        *(
            F.when(is_score_in_range(score), column(score)).alias(score)
            for score in SCORES
        ),
        "escolaridade",
        "areaFormacao",
        F.upper(F.trim("uf")).alias("uf"),
    )


def _with_features(
    profiles: DataFrame, feature_stats: dict[str, list[float | None]]
) -> DataFrame:
    """Add the feature vector. Numeric features are standardised, so a missing value is imputed as the mean."""
    standardised = {
        f"{name}_scaled": F.try_divide(column(name) - F.lit(mean), F.lit(stddev))
        for name, (mean, stddev) in feature_stats.items()
    }
    return with_features(
        profiles.withColumns(standardised), list(standardised), CATEGORICAL_FEATURES
    )


def train_segments(
    profiles: DataFrame, store: ModelStore, n_segments: int = N_SEGMENTS
) -> None:
    """Fit k-means, save the model and scaling statistics, and report the mean squared distance to the centroids."""
    aggs = [
        F.array(F.avg(name), F.stddev(name)).alias(name) for name in NUMERIC_FEATURES
    ]
    feature_stats = profiles.agg(F.count("*").alias("n_people"), *aggs).first().asDict()
    if n_people := feature_stats.pop("n_people"):
        # Initial centroids are sampled by position, so the seed only reproduces them if row order is deterministic.
        features_df = _with_features(
            profiles.repartition("person_no").sortWithinPartitions("person_no"),
            feature_stats,
        )
        model = KMeans(k=n_segments, seed=0, maxIter=15, tol=0.02, solver="row").fit(
            features_df
        )
        store.folder.create_json("scales.json", feature_stats)
        store.save(model)
        store.report(
            {
                "n_people": n_people,
                "mean_squared_distance": model.summary.trainingCost / n_people,
            }
        )


def with_segment(profiles: DataFrame, store: ModelStore) -> DataFrame:
    """Add each person's 1-based ``segment`` using the saved model."""
    model = store.load(KMeansModel)
    if model is None:
        return add_null_column(profiles, "segment", "int")
    predictions = model.transform(
        _with_features(profiles, (store.folder / "scales.json").read_json())
    )
    return predictions.select(
        *profiles.columns, (column("prediction") + 1).alias("segment")
    )


def segment_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each applicant to a segment by age, education, field of study, state and scores."""
    applications = read_applications(
        spark, data_dir, ["dataNascimento", *SCORES, *CATEGORICAL_FEATURES]
    )
    profiles = materialize(build_applicant_profiles(applications))
    store = ModelStore(new_scratch_location(spark, "segments"))
    train_segments(profiles, store)
    return with_segment(profiles, store)


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, mean age and scores, and most frequent education level, field of study and state."""
    means = segmented.groupBy("segment").agg(
        F.count("*").alias("n_people"),
        *(F.avg(name).alias(f"mean_{name}") for name in NUMERIC_FEATURES),
    )
    counts = count_rows(
        unpivot_columns(segmented, CATEGORICAL_FEATURES, keep=["segment"]),
        ["segment", "field", "raw_value"],
    )
    mode_aggs = [
        most_frequent(
            F.when(column("field") == name, column("raw_value")), "n_rows"
        ).alias(f"usual_{name}")
        for name in CATEGORICAL_FEATURES
    ]
    return means.join(counts.groupBy("segment").agg(*mode_aggs), "segment")


def describe_applicant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per applicant segment, for planning outreach."""
    return summarize_segments(segment_applicants(spark, data_dir))
