"""Reports on student backgrounds: work experience, languages and prior education."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.dates import parse_iso_date
from peneira.functions.encoding import repair_mojibake
from peneira.functions.expressions import column
from peneira.functions.text import strip, title_case
from peneira.operators.columns import with_column_once
from peneira.operators.conform import accepted
from peneira.operators.grouping import latest_by_key, most_frequent, sum_where
from peneira.records.education import check_for_relational
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import read_raw

# Cutoff date for jobs with no end date.
REPORT_DATE = dt.date(2024, 12, 31)


def _count_days_covered(intervals: Column) -> Column:
    """Count the distinct days covered by inclusive (first, last) intervals, which must be sorted by start date."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        first_uncovered_day = F.greatest(interval["first"], F.date_add(acc["until"], 1))
        days = acc["days"] + F.greatest(
            F.datediff(interval["last"], first_uncovered_day) + 1, F.lit(0)
        )
        return F.struct(
            days.alias("days"),
            F.greatest(acc["until"], interval["last"]).alias("until"),
        )

    return F.aggregate(
        intervals,
        F.expr("named_struct('days', 0L, 'until', date(null))"),
        merge_interval,
    )["days"]


def compute_work_experience(
    students: DataFrame, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Compute days worked per raw student document, counting overlapping days once. Requires no shuffle."""

    def to_interval(job: Column) -> Column:
        end_date = F.when(job["fim"].isNull(), report_date).otherwise(
            parse_iso_date(job["fim"])
        )
        return F.struct(
            parse_iso_date(job["inicio"]).alias("first"), end_date.alias("last")
        )

    jobs = F.coalesce("experiencia_profissional", F.array())
    valid_intervals = F.sort_array(
        F.filter(
            F.transform(jobs, to_interval),
            lambda interval: interval["first"] <= interval["last"],
        )
    )
    return with_column_once(students, "spans", valid_intervals).select(
        column(ID_COLUMN).alias("source_id"),
        F.size(jobs).cast("bigint").alias("n_jobs"),
        F.size("spans").cast("bigint").alias("n_usable"),
        _count_days_covered(column("spans")).alias("days_worked"),
        F.get("spans", 0)["first"].alias("first_day"),
    )


def student_work_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days of work experience from each student's nested job list."""
    return compute_work_experience(read_raw(spark, data_dir, "students"))


def count_spoken_languages(students: DataFrame) -> DataFrame:
    """Count students per language, and those who list only that language, using each student's latest raw document."""
    students_with_id = students.where("id_estudante is not null").select(
        "id_estudante", ID_COLUMN, "idiomas"
    )
    normalized = F.transform(
        "idiomas", lambda entry: title_case(strip(repair_mojibake(entry)))
    )
    languages = F.array_distinct(F.filter(normalized, lambda entry: entry != ""))
    latest_students = with_column_once(
        latest_by_key(students_with_id, ["id_estudante"], [ID_COLUMN]),
        "languages",
        languages,
    )
    return (
        latest_students.select(
            F.explode("languages").alias("idioma"),
            (F.size("languages") == 1).alias("is_only"),
        )
        .groupBy("idioma")
        .agg(F.count("*").alias("n_students"), F.count_if("is_only").alias("n_only"))
    )


def student_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per spoken language, after repairing mojibake and normalizing the language names."""
    return count_spoken_languages(read_raw(spark, data_dir, "students"))


def summarize_institutions(records: DataFrame) -> DataFrame:
    """Aggregate relational education rows by institution and field of study: counts, median duration and top course.

    The first aggregation uses grouping sets to count rows per history, duration and course. The second derives
    all metrics from those counts. Durations are whole days within the supported date range, which bounds the
    memory used by the exact median.
    """
    group_keys = ["instituicao", "areaFormacao"]
    detail_columns = ["IdFormacao", "days", "curso"]
    duration_days = F.datediff("dataTermino", "dataInicio")
    counts = (
        records.withColumn("days", F.when(duration_days >= 0, duration_days))
        .groupingSets(
            [[*group_keys, name] for name in detail_columns],
            *group_keys,
            *detail_columns,
        )
        .agg(F.count("*").alias("n"))
    )
    return counts.groupBy(*group_keys).agg(
        sum_where(column("curso").isNotNull(), "n").alias("n_records"),
        F.count("IdFormacao").alias("n_histories"),
        sum_where(column("days").isNotNull(), "n").alias("n_dated"),
        F.percentile("days", 0.5, column("n")).alias("median_days"),
        most_frequent("curso", "n").alias("top_course"),
    )


def education_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize students' prior education by institution and field of study."""
    documents = read_raw(spark, data_dir, "education_docs", spread=True)
    return summarize_institutions(accepted(check_for_relational(documents)))
