"""Approximate aggregations using fixed-size sketches, where exact results would require shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import (
    column,
    collection_literal,
    quote_identifier,
    string_array_literal,
)
from peneira.functions.identifiers import person_number
from peneira.operators.columns import cleaned, text_columns, union_by_name
from peneira.operators.grouping import unpivot_columns, roll_up
from peneira.records.applicants import select_answers, cleaned_answer
from peneira.records.collections import GRADES, is_score_in_range
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.raw_tables import EXPORTS, read_exports, read_raw
from peneira.workspace import new_scratch_location

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# This many counters keeps the frequency error below 0.03% of the column's values, so a 0.45% threshold
# reports every value with a frequency of at least 0.5% and none below 0.4%.
FREQUENCY_COUNTERS = 12_000
MIN_FREQUENT_SHARE = 0.0045
IDENTIFYING_COLUMNS = ("cpf2", "email2", "cep", "data_nascimento")


def add_applicant_sketch(
    export: DataFrame, export_name: str, summaries: ParquetTable
) -> None:
    """Append HLL sketches of the export's applicants per state and month, unless ``export_name`` is already stored."""
    applicants = export.select(
        cleaned_answer("uf"),
        F.trunc(cleaned_answer("dataInscricao"), "month").alias("applied_month"),
        cleaned("cpf2", person_number, alias="person_no"),
    )
    summary = (
        applicants.where("person_no is not null")
        .groupBy("uf", "applied_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("person_no", HLL_PRECISION).alias("people"),
        )
    )
    summaries.append(
        summary.withColumn("export", F.lit(export_name)), Batch(export_name)
    )


def estimate_distinct_applicants(summaries: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct applicants per state and month, per state, per month and overall."""
    keys = ["uf", "applied_month"]
    grains = {
        "state_month": keys,
        "state": ["uf"],
        "month": ["applied_month"],
        "all": [],
    }
    distinct_estimate = F.hll_sketch_estimate(F.hll_union_agg("people"))
    return roll_up(
        summaries, keys, grains, "grain", "n_rows", distinct_estimate.alias("n_people")
    )


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants from stored sketches, to which new exports can be added incrementally."""
    summaries = ParquetTable(new_scratch_location(spark, "applicant-summaries"))
    for name, export in zip(EXPORTS, read_exports(spark, data_dir)):
        add_applicant_sketch(export, name, summaries)
    return estimate_distinct_applicants(summaries.read())


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each string column."""
    names = text_columns(df)
    # The sketch skips empty strings, so every value is given a prefix.
    estimate_template = f"least(hll_sketch_estimate(hll_sketch_agg('.' || {{0}}, {HLL_PRECISION})), count({{0}}))"
    metrics = [
        F.expr(
            f"array({', '.join(template.format(quote_identifier(name)) for name in names)})"
        ).alias(metric_name)
        for metric_name, template in (
            ("n_values", "count({0})"),
            ("n_distinct", estimate_template),
        )
    ]
    return df.agg(*metrics).select(
        F.inline(
            F.arrays_zip(
                string_array_literal(names).alias("field"), "n_values", "n_distinct"
            )
        )
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw string column, to find candidate keys and columns suited to a dictionary."""
    reports = [
        estimate_column_cardinality(read_raw(spark, data_dir, table)).select(
            F.lit(table).alias("source"), "*"
        )
        for table in (*EXPORTS, "students", "grades")
    ]
    return union_by_name(*reports)


def estimate_subject_percentiles(
    grades: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the loaded grades for each subject."""
    estimates = F.percentile_approx(
        "nota", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    by_percentile = F.arrays_zip(
        collection_literal(list(percentiles), "array<int>").alias("pct"), "grade"
    )
    return (
        grades.where(is_score_in_range("nota"))
        .groupBy("disciplina")
        .agg(F.count("*").alias("n_grades"), estimates.alias("grade"))
        .select("disciplina", "n_grades", F.inline(by_percentile))
        .select("disciplina", "pct", "n_grades", "grade")
    )


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grade percentiles per subject, for setting pass marks."""
    return estimate_subject_percentiles(
        GRADES.loaded(read_raw(spark, data_dir, "grades"), ["disciplina", "nota"])
    )


def find_frequent_values(
    unpivoted: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return non-null values whose estimated relative frequency within their field is at least ``min_share``.

    ``unpivoted`` is the output of ``unpivot_columns``.
    """
    top_k = F.call_function(
        "approx_top_k",
        column("raw_value"),
        F.lit(int(2 / min_share)),
        F.lit(FREQUENCY_COUNTERS),
    )
    field_stats = (
        unpivoted.where("raw_value is not null")
        .groupBy("field")
        .agg(top_k.alias("top"), F.count("*").alias("n_total"))
    )
    candidates = field_stats.select(
        "field", F.inline("top").alias("raw_value", "n_rows"), "n_total"
    )
    return candidates.where(column("n_rows") >= column("n_total") * min_share)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in identifying columns, such as placeholders and default IDs."""
    applicants = select_answers(read_exports(spark, data_dir), IDENTIFYING_COLUMNS)
    sheet_ids = select_answers([read_raw(spark, data_dir, "grades")], ["id_notas"])
    return find_frequent_values(
        union_by_name(
            unpivot_columns(applicants, IDENTIFYING_COLUMNS),
            unpivot_columns(sheet_ids, ["id_notas"]),
        )
    )
