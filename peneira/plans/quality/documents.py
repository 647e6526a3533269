"""Profiling of the schemaless collections and reconciliation of the two education targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.dates import format_date, lenient_timestamp, to_utc_date
from peneira.functions.expressions import (
    as_text,
    column,
    is_one_of,
    string_array_literal,
)
from peneira.functions.nested import distinct_entries, json_value_type, mask_strings
from peneira.operators.grouping import sum_where, pad_with_labels
from peneira.plans.cleaning.dictionaries import (
    DOCUMENT_DATE_FIELDS,
    document_date_counts,
)
from peneira.records.education import (
    DATE_FIELDS,
    parse_education,
    relational_value,
    warehouse_value,
)
from peneira.schemas import EDUCATION_KEYS
from peneira.sources.documents import (
    ID_COLUMN,
    PARSED_COLUMN,
    JSON_COLUMN,
    parse_documents,
)
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize


def profile_document_keys(
    documents: DataFrame, declared_keys: Sequence[str]
) -> DataFrame:
    """Count documents per top-level key and value type, with a single row for all unparseable documents."""
    parsed = parse_documents(
        documents.withColumn(JSON_COLUMN, mask_strings(JSON_COLUMN))
    )
    keys = F.transform(
        distinct_entries(column(PARSED_COLUMN)),
        lambda entry: F.struct(
            entry["key"].alias("doc_key"), json_value_type(entry["value"]).alias("kind")
        ),
    )
    # Add a null-key sentinel entry to each document to get the total object count in the same pass.
    sentinel_kind = F.when(column(PARSED_COLUMN).isNull(), "unreadable").otherwise(
        "whole object"
    )
    sentinel = F.array(
        F.struct(
            F.lit(None).cast("string").alias("doc_key"), sentinel_kind.alias("kind")
        )
    )
    grouped = parsed.select(
        ID_COLUMN, F.inline(F.coalesce(F.concat(sentinel, keys), sentinel))
    ).groupBy("doc_key", "kind")
    counts = materialize(
        grouped.agg(F.count("*").alias("n_docs"), F.min(ID_COLUMN).alias("first_id"))
    )

    is_total = column("kind") == "whole object"
    n_objects = counts.agg(sum_where(is_total, "n_docs")).first()[0]
    return counts.where(~is_total).select(
        "doc_key",
        "kind",
        "n_docs",
        F.when(
            column("doc_key").isNotNull(), F.try_divide("n_docs", F.lit(n_objects))
        ).alias("share"),
        F.coalesce(is_one_of("doc_key", declared_keys), F.lit(False)).alias("declared"),
        "first_id",
    )


def discover_document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the keys and value types in the education documents, including keys that the load drops."""
    return profile_document_keys(
        read_raw(spark, data_dir, "education_docs", spread=True), EDUCATION_KEYS
    )


def count_date_orders(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count parseable slash-separated dates per field by day/month order.

    ``counts`` must have the columns ``field``, ``raw_value`` and ``n_rows``.
    """
    text = column("raw_value")
    first, second = (
        F.split_part(text, F.lit("/"), F.lit(position)).try_cast("int")
        for position in (1, 2)
    )
    detected_order = (
        F.when(lenient_timestamp(text).isNull(), "unreadable")
        .when(first > 12, "day_first")
        .when(second > 12, "month_first")
        .when(first == second, "same")
        .otherwise("ambiguous")
    )
    classified = counts.where(text.contains("/")).select(
        "field", detected_order.alias("evidence"), "n_rows"
    )

    orders = ("day_first", "month_first", "same", "ambiguous")
    totals = [
        sum_where(column("evidence") == order, "n_rows").alias(f"n_{order}")
        for order in orders
    ]
    is_day_first = column("n_day_first") > column("n_month_first")
    summary_columns = {
        "date_order": F.when(is_day_first, "day_first").otherwise("month_first"),
        "n_at_risk": F.when(is_day_first, column("n_ambiguous")).otherwise(0),
    }
    return (
        pad_with_labels(classified, "field", fields)
        .groupBy("field")
        .agg(*totals)
        .withColumns(summary_columns)
    )


def infer_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each date field is day-first, and count the values that month-first parsing would misread."""
    return count_date_orders(
        document_date_counts(spark, data_dir), DOCUMENT_DATE_FIELDS
    )


def diff_targets(documents: DataFrame) -> DataFrame:
    """Return the values that differ between each document's warehouse and relational rows.

    Both rows are derived from the same parsed document, so no join is needed.
    """
    warehouse = [
        (
            format_date(to_utc_date(warehouse_value(key)))
            if key in DATE_FIELDS
            else warehouse_value(key)
        )
        for key in EDUCATION_KEYS
    ]
    relational = [as_text(relational_value(key)) for key in EDUCATION_KEYS]
    target_arrays = [
        F.array(*warehouse).alias("warehouse_value"),
        F.array(*relational).alias("relational_value"),
    ]
    df = (
        parse_education(documents)
        .where(column(PARSED_COLUMN).isNotNull())
        .select(column(ID_COLUMN).alias("source_id"), *target_arrays)
    )
    zipped_values = F.arrays_zip(
        string_array_literal(EDUCATION_KEYS).alias("field"),
        "warehouse_value",
        "relational_value",
    )
    return df.select("source_id", F.inline(zipped_values)).where(
        "not warehouse_value <=> relational_value"
    )


def reconcile_education_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched values between the warehouse and relational copies of each education document."""
    return diff_targets(read_raw(spark, data_dir, "education_docs", spread=True))
