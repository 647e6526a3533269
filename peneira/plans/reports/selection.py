"""Reports on the selection process, built from cleaned applications with one row per person and day.

A person has at most one application per day in the supported date range, so per-person groups and windows
are bounded in size.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peneira.functions.expressions import column, string_array_literal
from peneira.functions.identifiers import person_number
from peneira.operators.columns import cleaned
from peneira.operators.grouping import roll_up, sum_where
from peneira.records.applications import APPROVED, get_current_applications
from peneira.sources.raw_tables import read_exports, read_raw

STAGES = ("Inscrição", "Teste Lógico", "Teste Técnico", "Vídeo", "Dinâmica", "Contrato")
DIVERSITY_COLUMNS = ("genero", "etnia", "pcd")
SIGNED, TERMINATED = "Assinado", "Distrato"
BASELINE_DAYS = 28


def read_applications(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the current applications from ``data_dir``, selecting the key columns and ``columns``."""
    return get_current_applications(*read_exports(spark, data_dir), columns)


def _applied_month() -> Column:
    return F.trunc("dataInscricao", "month").alias("applied_month")


def _is_approved() -> Column:
    return column("statusInscricao").eqNullSafe(APPROVED)


def build_funnel(applications: DataFrame) -> DataFrame:
    """Count the applications that reached each stage, per month. An unknown ``etapa`` defaults to the first stage."""
    furthest_stage = F.greatest(
        F.array_position(string_array_literal(STAGES), column("etapa")), F.lit(1)
    )
    stage_counts = F.array(
        *(F.count_if(column("furthest") > i) for i in range(len(STAGES)))
    )
    monthly_counts = (
        applications.withColumn("furthest", furthest_stage)
        .groupBy(_applied_month())
        .agg(stage_counts.alias("counts"))
    )
    stage_index = column("index")
    return monthly_counts.select(
        "*", F.posexplode("counts").alias("index", "n_reached")
    ).select(
        "applied_month",
        (stage_index + 1).alias("stage_no"),
        F.get(string_array_literal(STAGES), stage_index).alias("stage"),
        "n_reached",
        F.try_divide("n_reached", F.get("counts", stage_index - 1)).alias("pass_rate"),
    )


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many applications reach each selection stage, per application month."""
    return build_funnel(read_applications(spark, data_dir, ["etapa"]))


def summarize_approval_by_group(
    applications: DataFrame, keys: Sequence[str] = DIVERSITY_COLUMNS
) -> DataFrame:
    """Count applications, distinct applicants and approvals for every subset of ``keys`` (a cube)."""
    grouping_sets = [
        subset
        for size in range(len(keys) + 1)
        for subset in itertools.combinations(keys, size)
    ]
    totals = roll_up(
        applications.withColumns(
            {"n_applications": F.lit(1).cast("bigint"), "approved": _is_approved()}
        ),
        keys,
        {",".join(subset) or "all": subset for subset in grouping_sets},
        "grouped_by",
        "n_applications",
        F.count_distinct("person_no").alias("n_people"),
        F.count_if("approved").alias("n_approved"),
    )
    return totals.withColumn(
        "approval_rate", F.try_divide("n_approved", "n_applications")
    )


def applicant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applications and approval rates by gender, ethnicity and disability, in every combination."""
    return summarize_approval_by_group(
        read_applications(spark, data_dir, [*DIVERSITY_COLUMNS, "statusInscricao"])
    )


def summarize_conversion_by_charity(
    applications: DataFrame, students: DataFrame
) -> DataFrame:
    """Count applicants per referring charity: total, approved and enrolled (present in the raw student collection)."""
    applicants = applications.groupBy("ong", "person_no").agg(
        F.bool_or(_is_approved()).alias("approved")
    )
    enrolled = students.select(
        cleaned("cpf", person_number, alias="person_no")
    ).distinct()
    return (
        applicants.join(
            enrolled.withColumn("enrolled", F.lit(True)), "person_no", "left"
        )
        .groupBy("ong")
        .agg(
            F.count("*").alias("n_people"),
            F.count_if("approved").alias("n_approved"),
            F.count_if("enrolled").alias("n_enrolled"),
            F.count_if(column("approved") & column("enrolled")).alias(
                "n_approved_enrolled"
            ),
        )
        .withColumn("enrolment_rate", F.try_divide("n_enrolled", "n_people"))
    )


def referral_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join applicants to students on CPF (tax ID) and report conversion per referring charity."""
    applications = read_applications(spark, data_dir, ["ong", "statusInscricao"])
    return summarize_conversion_by_charity(
        applications, read_raw(spark, data_dir, "students")
    )


def get_repeat_applications(applications: DataFrame) -> DataFrame:
    """Return all applications from repeat applicants, each enriched with details of the previous attempts."""
    person_window = Window.partitionBy("person_no")
    ordered_window = person_window.orderBy("dataInscricao")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    attempts = applications.select(
        "person_no",
        F.row_number().over(ordered_window).alias("attempt"),
        "dataInscricao",
        F.datediff("dataInscricao", F.lag("dataInscricao").over(ordered_window)).alias(
            "days_since_last"
        ),
        "mediaTesteLogico",
        F.last("mediaTesteLogico", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_score"),
        F.coalesce(
            F.bool_or(_is_approved()).over(preceding_window), F.lit(False)
        ).alias("approved_before"),
        F.count("*").over(person_window).alias("n_attempts"),
    )
    return attempts.where("n_attempts > 1").drop("n_attempts")


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each attempt by a repeat applicant, with the days since the last attempt and the previous score."""
    return get_repeat_applications(
        read_applications(spark, data_dir, ["mediaTesteLogico", "statusInscricao"])
    )


def summarize_terminations_by_month(applications: DataFrame) -> DataFrame:
    """Compute the contract count, termination rate and median days to termination per application month.

    The exact median stores one count per distinct duration, so the supported date range bounds its memory use.
    """
    is_terminated = column("statusContrato") == TERMINATED
    elapsed_days = F.datediff(
        column("dataAssinaturaDistrato").cast("date"), "dataInscricao"
    )
    days_to_termination = F.when(is_terminated & (elapsed_days >= 0), elapsed_days)
    return (
        applications.where(column("statusContrato").isin(SIGNED, TERMINATED))
        .groupBy(_applied_month())
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_if(is_terminated).alias("n_terminated"),
            (F.count_if(is_terminated) / F.count("*")).alias("termination_rate"),
            F.count(days_to_termination).alias("n_dated"),
            F.median(days_to_termination).alias("median_days"),
        )
    )


def contract_termination_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contract terminations and time to termination per application month."""
    return summarize_terminations_by_month(
        read_applications(spark, data_dir, ["statusContrato", "dataAssinaturaDistrato"])
    )


def summarize_volume_by_day(
    applications: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Count total and first-time applications per day and compare the total with the preceding ``baseline_days``.

    Days with no applications are omitted.
    """
    first_application_date = F.min("dataInscricao").over(
        Window.partitionBy("person_no")
    )
    daily_counts = (
        applications.withColumn(
            "is_first", column("dataInscricao") == first_application_date
        )
        .groupBy("dataInscricao")
        .agg(F.count("*").alias("n"), F.count_if("is_first").alias("n_first"))
    )
    # Explode each daily count over the following days to get a rolling sum without an unpartitioned window.
    exploded = daily_counts.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    is_same_day = column("ahead") == 0
    totals = exploded.groupBy(
        F.date_add("dataInscricao", "ahead").alias("dataInscricao")
    ).agg(
        sum_where(is_same_day, "n").alias("n_applications"),
        sum_where(is_same_day, "n_first").alias("n_first_time"),
        sum_where(~is_same_day, "n").alias("n_previous"),
    )
    ratio = F.try_divide(column("n_applications") * baseline_days, "n_previous")
    return totals.where("n_applications > 0").withColumn("ratio", ratio)


def daily_application_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily application counts with a trailing four-week baseline to detect campaigns and faulty exports."""
    return summarize_volume_by_day(read_applications(spark, data_dir, []))
