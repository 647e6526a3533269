"""Load the applicant table from the two exports or from incoming CSV files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.plans.loads.runner import COPY_COUNT_COLUMN, Load, LoadRefused
from peneira.records.applicant_files import (
    DEDUP_COLUMNS,
    validate_file_records,
    parse_file_records,
    read_folder_records,
)
from peneira.records.applicants import (
    EXPORT_YEAR,
    normalize_headers,
    check_applicants,
    export_names,
    merge_exports,
    with_normalized_courses,
)
from peneira.schemas import (
    APPLICANT_HEADERS,
    APPLICANTS,
    EXPORT_COLUMNS,
    SHARED_EXPORT_COLUMNS,
)
from peneira.sinks.csv_files import Publication, read_written_csv
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.raw_tables import EXPORTS, raw_source, read_exports
from peneira.sources.source import FileLayout, Source
from peneira.workspace import new_scratch_location

log = logging.getLogger(__name__)


def _header_warnings(
    export_name: str,
    df: DataFrame,
    layouts: Sequence[FileLayout],
    expected: Sequence[str],
) -> Iterator[str]:
    for layout in layouts:
        unknown = [
            header for header in layout.columns[1:] if header not in EXPORT_COLUMNS
        ]
        missing = layout.lacking(expected)
        if (unknown or missing) and (
            not df.isEmpty() if layout.has_records is None else layout.has_records
        ):
            warning = f"{export_name} has the unknown headers {unknown} and lacks the columns {missing}{layout.where}"
            if len(expected) - len(missing) < max(1, len(unknown)):
                raise LoadRefused(
                    "load_applicants", reason=f"this is no applicant export: {warning}"
                )
            yield warning


def build_applicant_load(
    spark: SparkSession,
    older_export: Source,
    newer_export: Source,
    current_year: int | None = None,
    headers: Mapping[str, str] = APPLICANT_HEADERS,
) -> Load:
    """Build the load for both exports, given as CSV with raw ``headers`` or as tables with snake-case columns.

    Dates after ``current_year`` (default: the system year) are treated as typos. An export may span multiple files,
    each with its own column order. Unknown or missing headers in any file produce a warning and fail a strict load.
    A file with no known headers, or mostly unknown ones, always fails the load.
    """

    @cache
    def read_sources() -> list[tuple[DataFrame, list[FileLayout]]]:
        return [
            source.read_named(spark, partial(export_names, headers=headers))
            for source in (older_export, newer_export)
        ]

    def inspect_headers() -> list[str]:
        # Refresh the cache on each run; the extract then reads exactly the files that were inspected.
        read_sources.cache_clear()
        exports = zip(EXPORTS, read_sources(), (EXPORT_COLUMNS, SHARED_EXPORT_COLUMNS))
        return [
            warning
            for name, export, expected in exports
            for warning in _header_warnings(name, *export, expected)
        ]

    def extract() -> DataFrame:
        return merge_exports(
            *(df for df, _ in read_sources()), count_as=COPY_COUNT_COLUMN
        )

    def validate(merged: DataFrame) -> DataFrame:
        return check_applicants(with_normalized_courses(merged), current_year)

    return Load(
        "load_applicants",
        APPLICANTS,
        extract,
        validate,
        stages_extract=True,
        inspect=inspect_headers,
    )


def load_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate the two exports, clean and cast the 46 form fields, and overwrite the table."""
    return build_applicant_load(
        spark, *(raw_source(data_dir, name) for name in EXPORTS), EXPORT_YEAR
    ).trial(spark)


def stage_merged_exports(
    older_export: DataFrame, newer_export: DataFrame, staging: Publication
) -> DataFrame:
    """Overwrite the staged CSV with the merged, uncleaned exports and read it back."""
    merged = merge_exports(
        normalize_headers(older_export), normalize_headers(newer_export)
    )
    staging.publish_csv(merged)
    return read_written_csv(staging.current, merged.schema)


def merge_applicant_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two export schemas, drop exact duplicates, and stage the result as CSV for downstream tools."""
    return stage_merged_exports(
        *read_exports(spark, data_dir),
        Publication(new_scratch_location(spark, "merged-exports")),
    )


def build_applicant_file_load(
    spark: SparkSession,
    source: Source,
    header_report: ParquetTable,
    current_year: int | None = None,
    headers: Mapping[str, str] = APPLICANT_HEADERS,
) -> Load:
    """Build the load for incoming CSV files, read from a ``csv_source`` or a table of file contents.

    The load overwrites ``header_report`` with each unmapped header, the number of files containing it and
    the ID of the first such file.
    """
    is_record = F.isnull("header")

    def extract() -> DataFrame:
        if source.format == "csv":
            parsed = read_folder_records(spark, source, headers)
        else:
            parsed = parse_file_records(
                source.read(spark, spread=True), headers, with_drift=True
            )
        counts = F.count_if(is_record).alias(COPY_COUNT_COLUMN), F.count(
            "header"
        ).alias("n_files")
        return parsed.groupBy(*DEDUP_COLUMNS, "header").agg(
            *counts, F.min("file_id").alias("file_id")
        )

    def validate(staged: DataFrame) -> DataFrame:
        header_report.replace(
            staged.where(~is_record).selectExpr(
                "header", "n_files", "file_id as first_file_id"
            )
        )
        if n_unknown := header_report.read().count():
            log.warning(
                "%d unknown headers are not loaded; see %s",
                n_unknown,
                header_report.location.uri,
            )
        return validate_file_records(staged.where(is_record), current_year)

    return Load(
        "load_applicant_files", APPLICANTS, extract, validate, stages_extract=True
    )


def load_applicant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with differing schemas into one cleaned, typed and deduplicated table."""
    header_report = ParquetTable(new_scratch_location(spark, "unknown-headers"))
    return build_applicant_file_load(
        spark, raw_source(data_dir, "applicant_files"), header_report, EXPORT_YEAR
    ).trial(spark)
