"""Estimate student level and teacher leniency as separate effects.

A grade is modeled as its sheet's level plus its teacher's leniency. Both are fitted by least squares with an L2
penalty on the leniencies. Given the leniencies, each level is a mean, which leaves one linear equation per teacher.
The system is solved with the preconditioned conjugate gradient method. Each iteration runs two aggregations over
the (sheet, teacher) pairs, so neither sheets nor teachers are ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.operators.columns import union_by_name
from peneira.operators.skew import lookup
from peneira.records.collections import GRADES, is_score_in_range
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize

# The L2 penalty keeps all eigenvalues at or above 1, so the residual norm bounds the error of every estimate.
MAX_ERROR = 1e-3


def _sheet_means(pairs: DataFrame, teachers: DataFrame, value_col: str) -> DataFrame:
    """Return the mean of the teachers' ``value_col`` per sheet, weighted by grade count, as ``sheet_value``."""
    joined = lookup(
        pairs, teachers.select("teacher", value_col), ["teacher"], spread_by=["sheet"]
    )
    return joined.groupBy("sheet").agg(
        F.sum(F.col("share") * F.col(value_col)).alias("sheet_value")
    )


def _with_matvec_product(pairs: DataFrame, teachers: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``direction`` vector."""
    with_means = lookup(
        pairs,
        _sheet_means(pairs, teachers, "direction"),
        ["sheet"],
        spread_by=["teacher"],
    )
    sheet_effects = with_means.groupBy("teacher").agg(
        F.sum(F.col("n") * F.col("sheet_value")).alias("absorbed")
    )
    matvec = (F.col("n_grades") + 1) * F.col("direction") - F.col("absorbed")
    return materialize(
        teachers.join(sheet_effects, "teacher")
        .withColumn("response", matvec)
        .drop("absorbed")
    )


def _solve_linear_system(
    pairs: DataFrame, teachers: DataFrame, max_error: float
) -> DataFrame:
    """Solve for ``estimate`` by conjugate gradient from the initial ``residual``, preconditioned by ``diagonal``."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("response")
    preconditioned = residual / F.col("diagonal")

    def collect_sums(*exprs: Column) -> list[float]:
        return [total or 0.0 for total in teachers.agg(*map(F.sum, exprs)).first()]

    teachers, prev_rho = (
        teachers.withColumns({"estimate": F.lit(0.0), "direction": F.lit(0.0)}),
        1.0,
    )
    while True:
        squared_error, rho = collect_sums(
            residual * residual, residual * preconditioned
        )
        if squared_error <= max_error**2:
            return teachers
        teachers = _with_matvec_product(
            pairs,
            teachers.withColumn(
                "direction", preconditioned + rho / prev_rho * direction
            ),
        )
        step_size = rho / collect_sums(direction * matvec)[0]
        prev_rho = rho
        updates = {
            "estimate": F.col("estimate") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        teachers = teachers.withColumns(updates)


def estimate_levels_and_leniencies(
    grades: DataFrame, max_error: float = MAX_ERROR
) -> DataFrame:
    """Return one estimate per sheet and per teacher, fitted on in-range grades that have both a sheet and a teacher."""
    renamed = grades.selectExpr("IdNotas as sheet", "professorNome as teacher", "nota")
    valid_grades = renamed.dropna().where(is_score_in_range("nota"))
    pair_totals = materialize(
        valid_grades.groupBy("sheet", "teacher").agg(
            F.count("*").alias("n"), F.sum("nota").alias("total")
        )
    )
    summary_aggs = F.sum("n").alias("n_grades"), (F.sum("total") / F.sum("n")).alias(
        "mean_grade"
    )
    sheets = materialize(pair_totals.groupBy("sheet").agg(*summary_aggs))
    pairs = materialize(
        lookup(pair_totals, sheets, ["sheet"], spread_by=["teacher"]).selectExpr(
            *pair_totals.columns,
            "n / n_grades as share",
            "total - n * mean_grade as surplus",
        )
    )

    system_aggs = F.sum("surplus").alias("residual"), F.expr(
        "1 + sum(n * (1 - share))"
    ).alias("diagonal")
    teachers = _solve_linear_system(
        pairs,
        materialize(pairs.groupBy("teacher").agg(*summary_aggs, *system_aggs)),
        max_error,
    )
    levels = sheets.join(_sheet_means(pairs, teachers, "estimate"), "sheet")
    levels = levels.withColumn("estimate", F.col("mean_grade") - F.col("sheet_value"))
    return union_by_name(
        *(
            df.select(
                F.lit(kind).alias("kind"),
                F.col(kind).alias("name"),
                "n_grades",
                "mean_grade",
                "estimate",
            )
            for kind, df in (("sheet", levels), ("teacher", teachers))
        )
    )


def adjust_grades_for_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grade sheet's level adjusted for teacher leniency, so students can be compared fairly."""
    grades = GRADES.loaded(
        read_raw(spark, data_dir, "grades"), ["IdNotas", "professorNome", "nota"]
    )
    return estimate_levels_and_leniencies(grades)
