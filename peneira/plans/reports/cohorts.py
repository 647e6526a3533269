"""Reports that join students to their bootcamps, grades and prior education."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.operators.conform import accepted
from peneira.operators.grouping import roll_up, top_per_group
from peneira.operators.skew import lookup
from peneira.records.collections import (
    BOOTCAMPS,
    COMPLETED,
    DROPPED_OUT,
    GRADES,
    STUDENTS,
)
from peneira.records.education import check_for_warehouse
from peneira.sources.raw_tables import read_raw

EMPLOYED = "Empregado"
N_TOP_STUDENTS = 10


def compute_sheet_means(grade_documents: DataFrame) -> DataFrame:
    """Compute the count and mean of the loaded grades for each grade sheet."""
    grades = GRADES.loaded(grade_documents, ["IdNotas", "nota"])
    return grades.groupBy("IdNotas").agg(
        F.count("nota").alias("n_grades"), F.avg("nota").alias("mean_grade")
    )


def with_mean_grade(students: DataFrame, grade_documents: DataFrame) -> DataFrame:
    """Add ``n_grades`` and ``mean_grade``. Grades are pre-aggregated per sheet, so a hot key cannot fan out the join."""
    return lookup(
        students,
        compute_sheet_means(grade_documents),
        ["IdNotas"],
        spread_by=["IdEstudante"],
    ).fillna(0, "n_grades")


def summarize_education(documents: DataFrame) -> DataFrame:
    """Return the record count and most recently started course per education history, breaking ties alphabetically."""
    latest_first = F.struct(
        column("dataInicio").isNull(), -F.unix_seconds("dataInicio"), "curso"
    )
    return (
        accepted(
            check_for_warehouse(documents, keys=("IdFormacao", "curso", "dataInicio"))
        )
        .groupBy("IdFormacao")
        .agg(
            F.count("*").alias("n_education"),
            F.min_by("curso", latest_first).alias("latest_course"),
        )
    )


def build_student_overview(
    students: DataFrame, bootcamps: DataFrame, grades: DataFrame, education: DataFrame
) -> DataFrame:
    """Join the four raw collections into one row per current student."""
    join_keys = ["IdBootcamp", "IdNotas", "IdFormacao"]
    join_lookup = partial(
        lookup, spread_by=["IdEstudante"], like=STUDENTS.loaded(students, join_keys)
    )
    current_bootcamps = BOOTCAMPS.current(
        bootcamps, ["bootcampNome", "parceiroAssociado"]
    )
    overview = join_lookup(
        STUDENTS.current(students, ["nome", *join_keys]),
        compute_sheet_means(grades),
        ["IdNotas"],
    )
    overview = join_lookup(overview, summarize_education(education), ["IdFormacao"])
    overview = join_lookup(overview, current_bootcamps, ["IdBootcamp"])
    return overview.fillna(0, ["n_grades", "n_education"]).select(
        "IdEstudante",
        "nome",
        *current_bootcamps.columns,
        "n_grades",
        "mean_grade",
        "n_education",
        "latest_course",
    )


def student_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current student to their bootcamp, grades and education history."""
    tables = [
        read_raw(spark, data_dir, name) for name in ("students", "bootcamps", "grades")
    ]
    return build_student_overview(
        *tables, read_raw(spark, data_dir, "education_docs", spread=True)
    )


def summarize_outcomes(students: DataFrame, bootcamps: DataFrame) -> DataFrame:
    """Compute completion and employment rates per bootcamp, per sponsor and overall from the two raw collections."""
    status = column("statusNoBootcamp")
    conditions = {
        "n_completed": status == COMPLETED,
        "n_dropped": status == DROPPED_OUT,
        "n_employed": (status == COMPLETED)
        & (column("statusEmpregabilidade") == EMPLOYED),
    }
    current_students = STUDENTS.current(
        students, ["IdBootcamp", "statusNoBootcamp", "statusEmpregabilidade"]
    )
    counts = current_students.groupBy("IdBootcamp").agg(
        F.count("*").alias("n_students"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    counts_with_sponsor = counts.join(
        BOOTCAMPS.current(bootcamps, ["parceiroAssociado"]), "IdBootcamp", "left"
    )

    keys = ["parceiroAssociado", "IdBootcamp"]
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions]
    totals = roll_up(
        counts_with_sponsor,
        keys,
        {"bootcamp": keys, "sponsor": keys[:1], "all": []},
        "grain",
        "n_students",
        *sums,
    )
    return totals.selectExpr(
        "*",
        "try_divide(n_completed, n_completed + n_dropped) as completion_rate",
        "try_divide(n_employed, n_completed) as employment_rate",
    )


def bootcamp_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completion and employment per bootcamp, per sponsor and overall."""
    return summarize_outcomes(
        read_raw(spark, data_dir, "students"), read_raw(spark, data_dir, "bootcamps")
    )


def get_top_students(
    students: DataFrame, grades: DataFrame, top_n: int = N_TOP_STUDENTS
) -> DataFrame:
    """Return the ``top_n`` students by mean grade in each bootcamp from the two raw collections."""
    enrolled = STUDENTS.current(students, ["IdBootcamp", "IdNotas"]).dropna()
    graded = with_mean_grade(enrolled, grades).where("n_grades > 0")
    # Round means to six decimals so that floating-point summation order cannot affect ties.
    order_by = [
        F.round("mean_grade", 6).desc(),
        F.desc("n_grades"),
        column("IdEstudante"),
    ]
    top_students = top_per_group(
        graded, ["IdBootcamp"], order_by, top_n, rank_as="place"
    )
    return top_students.select(
        "IdBootcamp", "place", "IdEstudante", "n_grades", "mean_grade"
    )


def top_students_per_bootcamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten students with the highest mean grade in each bootcamp."""
    return get_top_students(
        read_raw(spark, data_dir, "students"), read_raw(spark, data_dir, "grades")
    )
