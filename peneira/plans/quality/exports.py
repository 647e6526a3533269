"""Profiling of the applicant exports, the incoming CSV files and their target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.csv_text import csv_fields
from peneira.functions.expressions import column, string_array_literal
from peneira.functions.missing import empty_to_null
from peneira.operators.columns import text_columns, union_by_name, with_column_once
from peneira.operators.grouping import (
    unpivot_columns,
    count_rows,
    most_frequent,
    sum_where,
    pad_with_labels,
)
from peneira.operators.inference import infer_types
from peneira.operators.skew import lookup
from peneira.records.applicant_files import split_files, unknown_headers
from peneira.records.applicants import (
    select_answers,
    union_exports_with_source,
    get_valid_applicants,
)
from peneira.schemas import APPLICANT_HEADERS, SHARED_EXPORT_COLUMNS
from peneira.sources.raw_tables import EXPORTS, read_exports, read_raw
from peneira.workspace import materialize


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type from all its values, and count the values that prevent a narrower type."""
    reports = [
        infer_types(select_answers([export], text_columns(export))).select(
            F.lit(name).alias("source"), "*"
        )
        for name, export in zip(EXPORTS, read_exports(spark, data_dir, spread=True))
    ]
    return union_by_name(*reports)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the null count, distinct count, min/max length and most frequent value of each string column."""
    names = text_columns(df)
    value = column("raw_value")
    counts = pad_with_labels(
        count_rows(unpivot_columns(df, names), ["field", "raw_value"]), "field", names
    )
    return counts.groupBy("field").agg(
        sum_where(value.isNull(), "n_rows").alias("n_null"),
        F.count(value).alias("n_distinct"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent(value, "n_rows").alias("top_value"),
        F.coalesce(F.max(F.when(value.isNotNull(), column("n_rows"))), F.lit(0)).alias(
            "n_top"
        ),
    )


def profile_applicant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the loaded applicant table."""
    return profile_text_columns(get_valid_applicants(*read_exports(spark, data_dir)))


def compute_export_drift(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Compute the total variation distance between the exports' raw value distributions for each shared column."""
    answers = select_answers(
        [union_exports_with_source(older, newer)],
        SHARED_EXPORT_COLUMNS,
        keep=["source"],
    )
    export_counts = [
        F.count_if(column("source") == name).alias(name) for name in EXPORTS
    ]
    counts = (
        unpivot_columns(answers, SHARED_EXPORT_COLUMNS, keep=["source"])
        .groupBy("field", "raw_value")
        .agg(*export_counts)
    )

    older_count, newer_count = map(column, EXPORTS)
    older_total = F.lit(older.count())
    newer_total = F.lit(newer.count())
    is_blank = column("raw_value").isNull()
    distance = (
        F.sum(
            F.abs(
                F.try_divide(older_count, older_total)
                - F.try_divide(newer_count, newer_total)
            )
        )
        / 2
    )
    return (
        pad_with_labels(counts, "field", SHARED_EXPORT_COLUMNS)
        .groupBy("field")
        .agg(
            F.try_divide(sum_where(is_blank, older_count), older_total).alias(
                "blank_a"
            ),
            F.try_divide(sum_where(is_blank, newer_count), newer_total).alias(
                "blank_b"
            ),
            F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
            F.count_if(~is_blank & (older_count == 0)).alias("n_new"),
        )
    )


def detect_export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's distribution drift between the older and newer exports."""
    return compute_export_drift(*read_exports(spark, data_dir))


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's records with the wrong field count, its header drift, and any earlier file it duplicates."""
    field_count_diffs = F.transform(
        "records", lambda record: F.size(csv_fields(record)) - column("width")
    )
    file_stats = with_column_once(
        split_files(files), "surplus", field_count_diffs
    ).select(
        "file_id",
        F.size("surplus").cast("bigint").alias("n_records"),
        F.size(F.filter("surplus", lambda n: n < 0)).cast("bigint").alias("n_short"),
        F.size(F.filter("surplus", lambda n: n > 0)).cast("bigint").alias("n_long"),
        F.size(F.array_except(string_array_literal(APPLICANT_HEADERS), "headers"))
        .cast("bigint")
        .alias("n_missing_headers"),
        unknown_headers().alias("unknown_headers"),
        F.unhex(F.sha2(empty_to_null("csv_text"), 256)).alias("digest"),
    )
    # Materialize so file contents are read only once; duplicate detection then uses the small per-file hashes.
    audited = materialize(file_stats)
    by_digest = audited.where("digest is not null").groupBy("digest")
    duplicates = (
        by_digest.agg(F.min("file_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    with_first_id = lookup(audited, duplicates, ["digest"], spread_by=["file_id"])
    return with_first_id.withColumn("copy_of", F.nullif("first_id", "file_id")).drop(
        "digest", "first_id"
    )


def audit_applicant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each incoming CSV file before it is loaded."""
    return audit_files(read_raw(spark, data_dir, "applicant_files", spread=True))
