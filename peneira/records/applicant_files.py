"""Parse delivered CSV files, mapping each file's columns by its own header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.csv_text import csv_fields, csv_header, csv_records
from peneira.functions.expressions import (
    built_once,
    column,
    collection_literal,
    is_one_of,
    let,
    string_array_literal,
)
from peneira.functions.missing import token_to_null
from peneira.operators.columns import union_by_name, with_column_once
from peneira.operators.conform import QuarantineContext
from peneira.records.applicants import EXPORT_YEAR, check_applicants
from peneira.schemas import APPLICANT_HEADERS, APPLICANTS, EXPORT_COLUMNS
from peneira.sources.csv_headers import FIRST_COLUMN, HeaderCatalogue
from peneira.sources.source import EXTRA_FIELDS_COLUMN, EXTRA_FIELDS_REASON, Source

# Deduplication key for the output of `parse_file_records`.
DEDUP_COLUMNS = ("answers", "overlong")


def _drop_first(array_col: Column) -> Column:
    return let(array_col, lambda arr: F.slice(arr, 2, F.size(arr)))


def split_files(files_df: DataFrame) -> DataFrame:
    """Add each file's data ``records``, column count (``width``) and ``headers`` (excluding the row number)."""
    header = F.coalesce(
        let(csv_header("csv_text"), csv_fields), string_array_literal([])
    )
    new_columns = {
        "records": _drop_first(csv_records("csv_text")),
        "width": F.size("header"),
        "headers": _drop_first(column("header")),
    }
    return (
        with_column_once(files_df, "header", header)
        .withColumns(new_columns)
        .drop("header")
    )


def unknown_headers(header_map: Mapping[str, str] = APPLICANT_HEADERS) -> Column:
    """Return the headers that map to no column, in file order. Apply to the output of ``split_files``."""
    return F.filter("headers", lambda header: ~is_one_of(header, header_map))


def parse_file_records(
    files_df: DataFrame,
    header_map: Mapping[str, str] = APPLICANT_HEADERS,
    with_drift: bool = False,
) -> DataFrame:
    """Return one row per record with its ``file_id`` and 46 ``answers`` in table order. Null tokens become null.

    A record with more fields than its header sets ``overlong`` instead, whose text and position keep it unique.
    ``with_drift`` reports schema drift by adding a row per unknown header per file, in the ``header`` column.
    """
    target_names = F.transform(
        "headers",
        lambda header: F.try_element_at(
            collection_literal(header_map, "map<string,string>"), header
        ),
    )
    positions = let(
        target_names,
        lambda names: F.transform(
            string_array_literal(APPLICANTS.names),
            lambda name: F.array_position(names, name),
        ),
    )
    drift = (
        F.array_distinct(unknown_headers(header_map))
        if with_drift
        else string_array_literal([])
    )
    mapped_df = split_files(files_df).select(
        "file_id",
        "width",
        "records",
        positions.alias("positions"),
        drift.alias("drift"),
    )
    exploded_df = mapped_df.select(
        "*", F.posexplode_outer(F.concat("drift", "records")).alias("index", "text")
    )
    records_df = exploded_df.where("text is not null").withColumn(
        "index", column("index") - F.size("drift")
    )
    parsed_df = with_column_once(
        records_df.drop("records", "drift"), "fields", csv_fields("text")
    )

    def get_answer(position: Column) -> Column:
        return F.when(
            position > 0, token_to_null(F.get("fields", position.cast("int")))
        )

    is_record = column("index") >= 0
    has_extra_fields = F.size("fields") > column("width")
    return parsed_df.select(
        "file_id",
        F.when(
            is_record & ~has_extra_fields, F.transform("positions", get_answer)
        ).alias("answers"),
        F.when(
            is_record & has_extra_fields, F.struct("file_id", "index", "text")
        ).alias("overlong"),
        *[F.when(~is_record, column("text")).alias("header")] * with_drift,
    )


def read_folder_records(
    spark: SparkSession,
    source: Source,
    header_map: Mapping[str, str] = APPLICANT_HEADERS,
) -> DataFrame:
    """Like ``parse_file_records`` with drift, but read directly from a ``csv_source`` to support files of any size."""
    canonical_headers = {name: header for header, name in header_map.items()}

    def canonicalize_headers(headers: Sequence[str]) -> list[str]:
        return [
            FIRST_COLUMN,
            *(
                canonical_headers.get(header_map.get(header), header)
                for header in headers[1:]
            ),
        ]

    catalogue = HeaderCatalogue.of(spark, source, canonicalize_headers)
    file_id = F.xxhash64("file").alias("file_id")
    raw_df = catalogue.records(
        [canonical_headers.get(name, "") for name in APPLICANTS.names]
    )
    indexed_df = raw_df.select(
        file_id,
        F.monotonically_increasing_id().alias("index"),
        "cells",
        EXTRA_FIELDS_COLUMN,
    )
    has_extra_fields = column(EXTRA_FIELDS_COLUMN).isNotNull()
    records_df = indexed_df.select(
        "file_id",
        F.when(~has_extra_fields, F.transform("cells", token_to_null)).alias("answers"),
        F.when(
            has_extra_fields,
            F.struct("file_id", "index", column(EXTRA_FIELDS_COLUMN).alias("text")),
        ).alias("overlong"),
    )
    return union_by_name(
        records_df,
        catalogue.headers_beyond({FIRST_COLUMN, *header_map}).select(file_id, "header"),
    )


@built_once
def _answer_columns() -> tuple[Column, ...]:
    return tuple(
        F.get("answers", position).alias(name)
        for position, name in enumerate(EXPORT_COLUMNS)
    )


def validate_file_records(
    records_df: DataFrame, current_year: int | None = EXPORT_YEAR
) -> DataFrame:
    """Clean and ``conform`` the output of ``parse_file_records``."""
    context = QuarantineContext(
        column("file_id"),
        problem=F.when(column("overlong").isNotNull(), EXTRA_FIELDS_REASON),
    )
    return check_applicants(
        records_df.select("file_id", "overlong", *_answer_columns()),
        current_year,
        origin=context,
    )
