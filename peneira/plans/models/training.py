"""Shared training utilities: the holdout split, feature assembly, the model store and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.operators.columns import add_null_column
from peneira.operators.grouping import count_rows
from peneira.operators.ordered import OrderedGroups, total_before
from peneira.storage import Location
from peneira.workspace import materialize

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
N_HASH_BUCKETS = 256
# Round scores so that floating-point summation order across tasks does not change the results of a rerun.
SCORE_DECIMALS = 6


def held_out(key: str) -> Column:
    """Flag about 20% of keys as held out. Hashing keeps all rows of a key in the same split on every run."""
    return (F.pmod(F.xxhash64(F.lit("held out"), key), HOLDOUT_MODULUS) == 0).alias(
        "held_out"
    )


@dataclass(frozen=True)
class ModelStore:
    """Stores the model and evaluation metrics of one training run in a new folder."""

    folder: Location

    def save(self, model: Model) -> None:
        model.save((self.folder / "model").uri)

    def load(self, kind: type[Model]) -> Model | None:
        """Load the saved model, or return None if training was skipped for lack of usable data."""
        return (
            kind.load((self.folder / "model").uri)
            if (self.folder / "model").exists()
            else None
        )

    def report(self, metrics: dict) -> None:
        log.info("quality of %s: %s", self.folder.uri, metrics)
        self.folder.create_json("quality.json", metrics)

    def quality(self) -> dict:
        return (self.folder / "quality.json").read_json()


def with_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    n_buckets: int = N_HASH_BUCKETS,
) -> DataFrame:
    """Add the ``features`` vector, filling numeric nulls with 0.

    Categorical columns are hashed into ``n_buckets`` buckets, so there is no vocabulary to collect, and null or
    unseen values need no special handling.
    """
    filled_cols = {
        f"_{name}": F.coalesce(column(name).cast("double"), F.lit(0.0))
        for name in numeric_cols
    }
    prepared_df = df.withColumns(filled_cols)
    input_cols = list(filled_cols)
    if categorical_cols:
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_categories",
            numFeatures=n_buckets,
        )
        prepared_df = hasher.transform(prepared_df)
        input_cols = [*input_cols, "_categories"]
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(prepared_df)
        .drop(*input_cols)
    )


@dataclass(frozen=True)
class LinearModel:
    """Linear regression for a numeric label or, if ``binary``, logistic regression for a boolean label.

    ``prior`` is the precision of a zero-mean Gaussian prior on each weight (L2), so it matters less with more rows.
    Increase ``category_slots`` to reduce hash collisions for high-cardinality categorical features.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    label: str
    binary: bool
    prior: float = 1.0
    category_slots: int = N_HASH_BUCKETS

    def train(self, train_df: DataFrame, store: ModelStore) -> None:
        """Fit and save a model, unless there are no labels or a class is missing. Duplicates become weighted rows."""
        labelled_df = train_df.where(column(self.label).isNotNull())
        label = column(self.label).cast("double").alias("label")
        weighted_df = materialize(
            count_rows(labelled_df, [*self.numbers, *self.categories, label], "weight")
        )
        n_rows, min_label, max_label = weighted_df.agg(
            F.sum("weight"), F.min("label"), F.max("label")
        ).first()
        if not n_rows or (self.binary and min_label == max_label):
            return
        estimator_cls = LogisticRegression if self.binary else LinearRegression
        estimator = estimator_cls(
            weightCol="weight",
            regParam=self.prior / n_rows,
            standardization=False,
            tol=1e-5,
        )
        store.save(
            estimator.fit(
                with_features(
                    weighted_df, self.numbers, self.categories, self.category_slots
                )
            )
        )

    def score(self, df: DataFrame, store: ModelStore, output_col: str) -> DataFrame:
        """Add the saved model's prediction or probability as ``output_col``, or null if no model was saved."""
        model = store.load(
            LogisticRegressionModel if self.binary else LinearRegressionModel
        )
        if model is None:
            return add_null_column(df, output_col, "double")
        score = (
            vector_to_array(column("probability"))[1]
            if self.binary
            else column("prediction")
        )
        scored_df = model.transform(
            with_features(df, self.numbers, self.categories, self.category_slots)
        )
        return scored_df.select(
            *df.columns, F.round(score, SCORE_DECIMALS).alias(output_col)
        )


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: dict[str, Column]
) -> dict[str, float | None]:
    """Compute ROC AUC for each named score: the probability that a positive outranks a negative, with ties as half."""
    score_counts = materialize(
        df.select(label_col, *(score.alias(name) for name, score in scores.items()))
        .unpivot(label_col, list(scores), "name", "score")
        .dropna()
        .groupBy("name", "score")
        .agg(
            F.count_if(label_col).cast("double").alias("n_true"),
            F.count_if(~column(label_col)).alias("n_false"),
        )
    )
    ranked_df = (
        OrderedGroups.of(score_counts, ["name"], ["score"])
        .with_running(n_below=total_before(column("n_false")))
        .rows
    )
    auc = F.expr(
        "try_divide(sum(n_true * (n_below + n_false / 2)), sum(n_true) * sum(n_false))"
    )
    return dict.fromkeys(scores) | dict(ranked_df.groupBy("name").agg(auc).collect())
