"""Upsert, diff and deduplicate applications across the two applicant exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column, string_array_literal
from peneira.functions.missing import blank_to_null
from peneira.operators.columns import cleaned, select_or_null, select_ordered
from peneira.operators.conform import accepted, rejected
from peneira.operators.grouping import latest_by_key
from peneira.records.applicants import (
    EXPORT_YEAR,
    STRICT_COLUMNS,
    cleaned_answer,
    union_exports_with_source,
    get_valid_applicants,
)
from peneira.records.applications import (
    EXPORT_ORDER,
    APPLICATION_KEY,
    validate_applications,
    with_application_key,
)
from peneira.schemas import (
    APPLICANTS,
    EXPORT_COLUMNS,
    SHARED_EXPORT_COLUMNS,
    source_name,
)
from peneira.sinks.destination import Destination
from peneira.sinks.target import Batch
from peneira.sources.raw_tables import EXPORTS, read_exports
from peneira.sources.source import EXTRA_FIELDS_COLUMN

ORIGINS = ("a", "b")
MOTHERS_NAME = "nomeMae"


def _upsert_rows(
    existing: DataFrame, incoming: DataFrame, missing_columns: Sequence[str]
) -> DataFrame:
    """Return the upserted table. Incoming values, even nulls, overwrite all columns except ``missing_columns``."""
    values = F.struct(
        *(column(name) for name in incoming.columns if name not in APPLICATION_KEY)
    )
    joined = existing.select(*APPLICATION_KEY, values.alias("old")).join(
        incoming.select(*APPLICATION_KEY, values.alias("new")),
        list(APPLICATION_KEY),
        "full",
    )
    old, new = column("old"), column("new")
    merged = joined.withColumn("winner", F.coalesce(new, old)).select("*", "winner.*")
    origin = F.when(old["origin"] != new["origin"], "both").otherwise(column("origin"))
    return merged.withColumns(
        {"origin": origin, **{name: old[name] for name in missing_columns}}
    )


def merge_export(
    export: DataFrame,
    origin: str,
    destination: Destination,
    batch: Batch,
    current_year: int | None = None,
) -> None:
    """Upsert a raw export into the target, keyed by person and date. Its first column must be the row number."""
    numbered = export.withColumns(
        {
            "source": F.lit(origin),
            "row_no": column(export.columns[0]).try_cast("bigint"),
        }
    )
    forms = select_or_null(
        numbered,
        (*EXPORT_ORDER, *EXPORT_COLUMNS, *{EXTRA_FIELDS_COLUMN} & {*export.columns}),
    )
    # Only the key and strict columns determine which row is kept, so clean the rest after deduplication.
    deferred_columns = [
        name
        for name in APPLICANTS.names
        if name not in (*APPLICATION_KEY, *STRICT_COLUMNS)
    ]
    validated = validate_applications(
        forms, (), keep=[*map(source_name, deferred_columns)], current_year=current_year
    )
    destination.quarantine.append(rejected(validated), batch)

    deduplicated = latest_by_key(accepted(validated), APPLICATION_KEY, ["row_no"])
    answers = [cleaned_answer(name, current_year) for name in deferred_columns]
    applications = deduplicated.select(
        *APPLICATION_KEY, *STRICT_COLUMNS, *answers, column("source").alias("origin")
    )
    if destination.target.exists():
        missing_columns = [
            name
            for name in (*deferred_columns, *STRICT_COLUMNS)
            if source_name(name) not in export.columns
        ]
        applications = _upsert_rows(
            destination.target.read(), applications, missing_columns
        )
    destination.target.replace(
        select_ordered(applications, ("person_no", *APPLICANTS.names, "origin")), batch
    )


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer export into the table built from the older one, keeping one row per application."""
    destination = Destination.in_scratch(spark, "applications")
    for origin, export in zip(ORIGINS, read_exports(spark, data_dir)):
        merge_export(
            export, origin, destination, Batch(f"export-{origin}"), EXPORT_YEAR
        )
    return destination.target.read()


def diff_exports(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Return added, removed and changed applications, deduplicating and matching rows in a single aggregation."""
    answers = F.array(
        *(cleaned(name, blank_to_null) for name in SHARED_EXPORT_COLUMNS)
    ).alias("answers")
    keyed = with_application_key(union_exports_with_source(older, newer)).select(
        *APPLICATION_KEY, "source", "row_no", answers
    )
    latest_answers = [
        F.max_by("answers", F.when(F.col("source") == name, F.col("row_no"))).alias(
            name
        )
        for name in EXPORTS
    ]
    paired = (
        keyed.dropna(subset=list(APPLICATION_KEY))
        .groupBy(*APPLICATION_KEY)
        .agg(*latest_answers)
    )

    before, after = map(column, EXPORTS)
    changed_fields = F.filter(
        string_array_literal(SHARED_EXPORT_COLUMNS),
        lambda _, index: ~before[index].eqNullSafe(after[index]),
    )
    return paired.where(~before.eqNullSafe(after)).select(
        "person_no",
        F.col("dataInscricao").alias("applied_on"),
        F.when(after.isNull(), "removed")
        .when(before.isNull(), "added")
        .otherwise("changed")
        .alias("change_kind"),
        F.when(before.isNotNull() & after.isNotNull(), changed_fields)
        .otherwise(string_array_literal([]))
        .alias("changed_fields"),
    )


def diff_applicant_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the applications added, removed or changed between the exports, with the columns that changed."""
    return diff_exports(*read_exports(spark, data_dir))


def merge_duplicate_applicants(applicants: DataFrame) -> DataFrame:
    """Deduplicate loaded rows on all columns except the mother's name, keeping its maximum and a row count."""
    grouped = applicants.groupBy(
        *(column(name) for name in APPLICANTS.names if name != MOTHERS_NAME)
    )
    deduplicated = grouped.agg(
        F.max(MOTHERS_NAME).alias(MOTHERS_NAME), F.count("*").alias("n_copies")
    )
    return select_ordered(deduplicated, (*APPLICANTS.names, "n_copies"))


def dedupe_cleaned_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates that remain because the load deduplicates rows before cleaning them."""
    return merge_duplicate_applicants(
        get_valid_applicants(*read_exports(spark, data_dir))
    )
