"""Dictionaries mapping raw values to cleaned values. Values are aggregated first, so each is cleaned only once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions import dates
from peneira.functions.cleaners import clean_text, normalize_course
from peneira.functions.encoding import repair_mojibake, restore_encoding
from peneira.functions.expressions import Cleaner, column, is_one_of
from peneira.functions.missing import blank_to_null
from peneira.operators.columns import cleaned, union_by_name, with_column_once
from peneira.operators.grouping import unpivot_columns, count_rows
from peneira.records.applicants import (
    COURSE_COLUMN,
    DATE_COLUMNS,
    EXPORT_YEAR,
    SIGNATURE_COLUMN,
    TEXT_CLEANERS,
    select_answers,
)
from peneira.records.education import (
    DATE_FIELDS,
    TEXT_FIELDS,
    is_non_string,
    parse_education,
    raw_field,
    string_field,
)
from peneira.sources.documents import PARSED_COLUMN
from peneira.sources.raw_tables import read_exports, read_raw

DOCUMENT_DATE_FIELDS = ("data_nascimento", "data_inscricao", *DATE_FIELDS)


def _value_counts(unpivoted: DataFrame) -> DataFrame:
    return count_rows(unpivoted.where("raw_value is not null"), ["field", "raw_value"])


def clean_by_field(cleaners: Mapping[str, Cleaner]) -> Column:
    """Clean the ``raw_value`` of each ``unpivot_columns`` row with the cleaner for its ``field``."""
    result = F.lit(None)
    for cleaner in dict.fromkeys(cleaners.values()):
        fields = [
            name for name, field_cleaner in cleaners.items() if field_cleaner is cleaner
        ]
        result = F.when(
            is_one_of("field", fields), cleaned("raw_value", cleaner)
        ).otherwise(result)
    return result.alias("cleaned")


def applicant_text_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw name, place, status, country and postal code in the exports to its cleaned value."""
    fields = list(TEXT_CLEANERS)
    counts = _value_counts(
        unpivot_columns(select_answers(read_exports(spark, data_dir), fields), fields)
    )
    return counts.select("field", "raw_value", clean_by_field(TEXT_CLEANERS), "n_rows")


def course_counts(exports: Sequence[DataFrame]) -> DataFrame:
    """Return ``n_rows`` per distinct course name (``raw_value``), grouping all blanks as null."""
    return count_rows(
        union_by_name(*exports),
        [cleaned(COURSE_COLUMN, blank_to_null, alias="raw_value")],
    )


def course_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text course name in the exports to its normalized form."""
    normalized = cleaned("raw_value", normalize_course, alias="cleaned")
    return course_counts(read_exports(spark, data_dir)).select(
        "raw_value", normalized, "n_rows"
    )


def applicant_date_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw date in the exports to its parsed value, with a parse status explaining null results."""
    fields = [*DATE_COLUMNS, SIGNATURE_COLUMN]
    counts = _value_counts(
        unpivot_columns(select_answers(read_exports(spark, data_dir), fields), fields)
    )
    raw = column("raw_value")
    is_date_field = column("field") != SIGNATURE_COLUMN
    parse_status = F.when(
        is_date_field, dates.form_date_parse_status(raw, EXPORT_YEAR)
    ).otherwise(dates.signature_time_parse_status(raw))
    date_as_timestamp = dates.form_date(raw, EXPORT_YEAR).cast("timestamp_ntz")
    parsed = F.when(is_date_field, date_as_timestamp).otherwise(
        dates.signature_time(raw)
    )
    return counts.select(
        "field", raw, parse_status.alias("verdict"), parsed.alias("parsed"), "n_rows"
    )


def document_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``n_rows`` per distinct string in the ``DOCUMENT_DATE_FIELDS`` of the three collections."""
    parsed = parse_education(
        read_raw(spark, data_dir, "education_docs", spread=True), DATE_FIELDS
    )
    date_values = union_by_name(
        unpivot_columns(read_raw(spark, data_dir, "students"), ["data_nascimento"]),
        unpivot_columns(read_raw(spark, data_dir, "grades"), ["data_inscricao"]),
        unpivot_columns(
            parsed.select(*(string_field(key).alias(key) for key in DATE_FIELDS)),
            DATE_FIELDS,
        ),
    )
    return _value_counts(date_values)


def document_date_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date string in the collections with the lenient and day-first parsers, and flag conflicts."""
    lenient = cleaned("raw_value", dates.lenient_timestamp)
    day_first = cleaned("raw_value", dates.day_first_date)
    return document_date_counts(spark, data_dir).select(
        "field",
        "raw_value",
        lenient.alias("lenient"),
        day_first.alias("day_first"),
        F.coalesce(lenient.cast("date") != day_first, F.lit(False)).alias(
            "conflicting"
        ),
        "n_rows",
    )


def education_text_counts(documents: DataFrame) -> DataFrame:
    """Return ``n_rows`` per distinct string in the four text fields, grouping missing and null values as null."""
    field_structs = [
        F.struct(
            F.lit(key).alias("field"),
            raw_field(key).alias("raw_value"),
            is_non_string(key).alias("skip"),
        )
        for key in TEXT_FIELDS
    ]
    parsed = parse_education(documents, TEXT_FIELDS).where(
        column(PARSED_COLUMN).isNotNull()
    )
    return count_rows(
        parsed.select(F.inline(F.array(*field_structs))).where("not skip"),
        ["field", "raw_value"],
    )


def education_text_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw education status, course, school and field of study to its repaired and cleaned values."""
    return education_text_counts(
        read_raw(spark, data_dir, "education_docs", spread=True)
    ).select(
        "field",
        "raw_value",
        repair_mojibake("raw_value").alias("repaired"),
        clean_text("raw_value").alias("cleaned"),
        "n_rows",
    )


def undo_misdecoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly reverse mojibake in education text and compare the result with the rule-based repair."""
    counts = education_text_counts(
        read_raw(spark, data_dir, "education_docs", spread=True)
    )
    restored = with_column_once(
        counts.where("raw_value is not null"), "result", restore_encoding("raw_value")
    )
    return restored.select(
        "field",
        "raw_value",
        F.col("result.text").alias("restored"),
        F.col("result.layers").alias("n_rounds"),
        (F.col("result.text") == repair_mojibake("raw_value")).alias("rules_agree"),
        "n_rows",
    )
