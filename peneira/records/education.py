"""Clean education documents for the warehouse and for a relational table, using slightly different rules for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peneira.functions.cleaners import repaired_title
from peneira.functions.dates import as_utc, day_first_date, lenient_timestamp
from peneira.functions.expressions import built_once, column, is_one_of
from peneira.functions.missing import NULL_TOKENS, fill_null
from peneira.functions.nested import clean_json_field, is_non_string_field
from peneira.operators.conform import QuarantineContext, conform
from peneira.schemas import (
    EDUCATION_KEYS,
    EDUCATION_RELATIONAL,
    EDUCATION_WAREHOUSE,
    project_schema,
)
from peneira.sources.documents import (
    ID_COLUMN,
    PARSED_COLUMN,
    ERROR_COLUMN,
    JSON_COLUMN,
    parse_documents,
    get_parse_error,
)

HISTORY_ID = "IdFormacao"
TEXT_FIELDS = ("status", "curso", "instituicao", "areaFormacao")
DATE_FIELDS = ("dataInicio", "dataTermino")


def parse_education(
    documents: DataFrame, keys: Sequence[str] = EDUCATION_KEYS
) -> DataFrame:
    """Parse each document once, for use by this module's column expressions."""
    return parse_documents(documents, keys)


def raw_field(key: str) -> Column:
    """Return the key's value as a string, or null if it is missing or null."""
    return column(PARSED_COLUMN)[key]


@built_once
def is_non_string(key: str) -> Column:
    """Return whether the key holds a JSON array, object, number or boolean."""
    return is_non_string_field(JSON_COLUMN, key, raw_field(key))


def string_field(key: str) -> Column:
    """Return the key's value if it is a JSON string, otherwise null."""
    return F.when(~is_non_string(key), raw_field(key))


@built_once
def _clean_text_field(key: str) -> Column:
    if key == HISTORY_ID:
        return clean_json_field(JSON_COLUMN, key, raw_field(key))
    return clean_json_field(JSON_COLUMN, key, raw_field(key), repaired_title)


@built_once
def warehouse_value(key: str) -> Column:
    """Clean a field for the warehouse, treating null tokens as missing and parsing dates in any common format."""
    if key in DATE_FIELDS:
        return as_utc(lenient_timestamp(raw_field(key))).alias(key)
    text = F.when(~is_one_of(raw_field(key), NULL_TOKENS), _clean_text_field(key))
    return (fill_null(text) if key in TEXT_FIELDS else text).alias(key)


@built_once
def relational_value(key: str) -> Column:
    """Clean a field for the relational table, treating null tokens as text and parsing only day-first dates."""
    if key in DATE_FIELDS:
        return day_first_date(raw_field(key)).alias(key)
    return (
        fill_null(_clean_text_field(key))
        if key in TEXT_FIELDS
        else _clean_text_field(key)
    ).alias(key)


def _validate_documents(
    documents: DataFrame,
    columns: Sequence[Column],
    schema: StructType,
    keep: Sequence[str],
) -> DataFrame:
    cleaned_df = parse_education(documents).select(
        ID_COLUMN, JSON_COLUMN, get_parse_error().alias(ERROR_COLUMN), *columns
    )
    return conform(
        cleaned_df,
        schema,
        keep=keep,
        origin=QuarantineContext(
            column(ID_COLUMN), F.struct(JSON_COLUMN), column(ERROR_COLUMN)
        ),
    )


def check_for_warehouse(
    documents: DataFrame, keep: Sequence[str] = (), keys: Sequence[str] = EDUCATION_KEYS
) -> DataFrame:
    """Clean and ``conform`` the given ``keys``. Only documents that are not JSON objects are rejected."""
    return _validate_documents(
        documents,
        [warehouse_value(key) for key in keys],
        project_schema(EDUCATION_WAREHOUSE, keys),
        keep,
    )


def check_for_relational(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``check_for_warehouse``, but with the relational table's cleaning rules."""
    return _validate_documents(
        documents,
        [relational_value(key) for key in EDUCATION_KEYS],
        EDUCATION_RELATIONAL,
        keep,
    )
