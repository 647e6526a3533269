"""Previews of each table-level step in isolation, from column transformations to write/read round trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peneira import schemas
from peneira.functions.dates import form_date
from peneira.functions.missing import unanswered_to_null
from peneira.functions.text import title_case
from peneira.operators import columns
from peneira.operators.conform import REJECTION_REASON, accepted, conform
from peneira.records.applicants import DATE_COLUMNS, EXPORT_YEAR, TEXT_CLEANERS
from peneira.records.education import check_for_relational
from peneira.sinks.csv_files import Publication, read_written_csv, write_csv
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.documents import ID_COLUMN, ERROR_COLUMN, documents_to_table
from peneira.sources.raw_tables import (
    NEWER_EXPORT,
    OLDER_EXPORT,
    read_exports,
    read_raw,
)
from peneira.workspace import new_scratch_location


def preview_documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the education documents into one raw column per schema key."""
    keys = schemas.EDUCATION_KEYS
    flattened = documents_to_table(
        read_raw(spark, data_dir, "education_docs", spread=True), keys, nested=keys
    )
    return flattened.where(f"{ERROR_COLUMN} is null").select(
        ID_COLUMN, *map(schemas.source_name, keys)
    )


def preview_drop_document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the document ID column from the grades."""
    return columns.drop_if_present(read_raw(spark, data_dir, "grades"), ID_COLUMN)


def preview_drop_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first column (the row number) from the newer export."""
    return columns.drop_by_position(read_raw(spark, data_dir, NEWER_EXPORT), 0)


def preview_add_missing_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing mother's name column to the newer export, filled with nulls."""
    return columns.add_null_column(read_raw(spark, data_dir, NEWER_EXPORT), "nome_mae")


def preview_declared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the older export's columns to match the warehouse schema."""
    column_mapping = dict(zip(schemas.EXPORT_COLUMNS, schemas.APPLICANTS.names))
    return columns.rename_columns(
        read_raw(spark, data_dir, OLDER_EXPORT), column_mapping
    )


def preview_declared_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the columns in the grades schema, in schema order."""
    return columns.select_ordered(
        read_raw(spark, data_dir, "grades"),
        map(schemas.source_name, schemas.GRADES.names),
    )


def preview_title_cased_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``title_case`` to all columns configured to use it, in a single projection."""
    names = [name for name, clean in TEXT_CLEANERS.items() if clean is title_case]
    return columns.apply_to_columns(
        read_raw(spark, data_dir, OLDER_EXPORT).select("row_no", *names),
        title_case,
        names,
    )


def preview_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the three date columns of the application form."""
    raw_dates = read_raw(spark, data_dir, OLDER_EXPORT).select("row_no", *DATE_COLUMNS)
    return columns.apply_to_columns(
        raw_dates, partial(form_date, current_year=EXPORT_YEAR), DATE_COLUMNS
    )


def preview_unanswered_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set unanswered questions in the older export to null."""
    return columns.apply_to_columns(
        read_raw(spark, data_dir, OLDER_EXPORT),
        unanswered_to_null,
        schemas.EXPORT_COLUMNS,
    )


def preview_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the older export after dropping the row number."""
    return columns.distinct_rows(
        columns.drop_by_position(read_raw(spark, data_dir, OLDER_EXPORT), 0)
    )


def preview_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both exports by column name."""
    return columns.union_by_name(*read_exports(spark, data_dir))


def preview_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw grades to their schema type and flag whether each row conforms without cleaning."""
    grades = read_raw(spark, data_dir, "grades").withColumnRenamed(
        "id_notas", "IdNotas"
    )
    return conform(
        grades,
        schemas.project_schema(schemas.GRADES, ["IdNotas", "nota"]),
        keep=[ID_COLUMN],
    ).drop(REJECTION_REASON)


def preview_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the older export as CSV and read it back."""
    export = read_raw(spark, data_dir, OLDER_EXPORT, spread=True)
    output_dir = new_scratch_location(spark, "export-csv")
    write_csv(export, output_dir)
    return read_written_csv(output_dir, export.schema)


def preview_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned education rows as CSV and read back the current version."""
    publication = Publication(new_scratch_location(spark, "education-csv"))
    publication.publish_csv(
        accepted(
            check_for_relational(
                read_raw(spark, data_dir, "education_docs", spread=True)
            )
        )
    )
    return read_written_csv(publication.current, schemas.EDUCATION_RELATIONAL)


def preview_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the older export to a table, overwrite its data and schema with the newer export, and read it back."""
    table = ParquetTable(new_scratch_location(spark, "latest-export"))
    for export in read_exports(spark, data_dir):
        table.replace(export)
    return table.read()
