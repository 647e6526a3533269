"""Grade statistics by subject and teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.operators.grouping import count_rows
from peneira.operators.ordered import exact_median
from peneira.operators.skew import join_null_safe
from peneira.records.collections import GRADES, is_score_in_range
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize


def compute_teacher_statistics(grades: DataFrame) -> DataFrame:
    """Aggregate loaded grades by subject and teacher: counts, mean, standard deviation, exact median and subject mean."""
    keys = ["disciplina", "professorNome"]
    valid_grades = grades.where(is_score_in_range("nota"))
    teacher_stats = valid_grades.groupBy(*keys).agg(
        F.count("*").alias("n_grades"),
        F.count_distinct("IdNotas").alias("n_sheets"),
        F.avg("nota").alias("mean_grade"),
        F.stddev_samp("nota").alias("spread"),
    )
    histogram = materialize(count_rows(valid_grades, [*keys, "nota"], "n"))
    medians = exact_median(histogram, keys, "nota", "n", median_as="median_grade")
    subject_means = histogram.groupBy("disciplina").agg(
        F.expr("sum(nota * n) / sum(n)").alias("subject_mean")
    )
    return join_null_safe(
        join_null_safe(teacher_stats, medians, keys), subject_means, ["disciplina"]
    )


def grade_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how teachers grade within each subject."""
    columns = ["disciplina", "professorNome", "IdNotas", "nota"]
    return compute_teacher_statistics(
        GRADES.loaded(read_raw(spark, data_dir, "grades"), columns)
    )
