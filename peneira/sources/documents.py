"""Readers for document collections from JSON Lines exports, tables or a document store connector.

A collection has one of two layouts: one JSON string per document in ``doc_json``, or one column per field.
The store's ``_id`` is optional in both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.functions.nested import clean_json_field, parse_json_object
from peneira.functions.typed_json import (
    count_typed_fields,
    count_typed_values,
    unwrap_typed_fields,
    parse_typed_fields,
    unwrap_typed_values,
)
from peneira.operators.columns import (
    add_null_column,
    evaluate_once,
    rename_columns,
    with_column_once,
)
from peneira.schemas import source_name
from peneira.sources.source import EXTRA_FIELDS_COLUMN, EXTRA_FIELDS_REASON, Source

ID_COLUMN = "_id"
JSON_COLUMN = "doc_json"
PARSED_COLUMN = "_document"
ERROR_COLUMN = "_load_problem"
NOT_AN_OBJECT_REASON = "not a JSON object"
_TYPED_COLUMN = "_typed"


def from_json_lines(lines_df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Convert JSON lines to a collection. IDs, dates and numbers may be plain or in the store's typed export format.

    ``count_as`` adds a column counting the typed top-level fields. Counting requires a parse, whose result is kept
    for ``documents_to_table``. Documents fully handled by that parse keep their original JSON text.
    """
    non_blank_df = lines_df.where(F.trim("value") != "")
    doc_id = F.get_json_object(JSON_COLUMN, "$._id")
    if count_as is None:
        return with_column_once(
            non_blank_df, JSON_COLUMN, unwrap_typed_values("value")
        ).select(doc_id.alias(ID_COLUMN), JSON_COLUMN)

    def when_typed(typed_expr: Column, fallback: Column) -> Column:
        return F.when(column(_TYPED_COLUMN).isNotNull(), typed_expr).otherwise(fallback)

    typed_df = with_column_once(
        non_blank_df, _TYPED_COLUMN, parse_typed_fields("value")
    )
    json_df = with_column_once(
        typed_df, JSON_COLUMN, when_typed(column("value"), unwrap_typed_values("value"))
    )
    parsed_df = with_column_once(
        json_df,
        PARSED_COLUMN,
        when_typed(
            unwrap_typed_fields(column(_TYPED_COLUMN)), parse_json_object(JSON_COLUMN)
        ),
    )
    typed_count = when_typed(
        count_typed_values(column(_TYPED_COLUMN)), count_typed_fields("value")
    ).alias(count_as)
    return parsed_df.select(
        evaluate_once(
            when_typed(F.try_element_at(PARSED_COLUMN, F.lit(ID_COLUMN)), doc_id).alias(
                ID_COLUMN
            ),
            typed_count,
        ),
        JSON_COLUMN,
        PARSED_COLUMN,
    )


def read_collection(spark: SparkSession, source: Source) -> DataFrame:
    """Read the full collection. JSON files are read as text lines so that malformed records can be quarantined."""
    if source.format == "json":
        return from_json_lines(
            Source(source.path, "text", source.options).read(spark, spread=True)
        )
    return source.read_all(spark, spread=True)


def _ensure_id_column(collection: DataFrame) -> DataFrame:
    return (
        collection
        if ID_COLUMN in collection.columns
        else add_null_column(collection, ID_COLUMN)
    )


def parse_documents(
    collection: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse each document once into ``PARSED_COLUMN``. Input with a column per field is serialized to JSON first."""
    if JSON_COLUMN not in collection.columns:
        fields = [column(name) for name in collection.columns if name != ID_COLUMN]
        collection = collection.withColumn(JSON_COLUMN, F.to_json(F.struct(*fields)))
    return with_column_once(
        _ensure_id_column(collection),
        PARSED_COLUMN,
        parse_json_object(JSON_COLUMN, keys),
    )


def get_parse_error() -> Column:
    """Return a document's rejection reason, or null if it is a JSON object. Use after ``parse_documents``."""
    return F.when(column(PARSED_COLUMN).isNull(), NOT_AN_OBJECT_REASON)


def documents_to_table(
    collection: DataFrame,
    field_names: Sequence[str],
    nested: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract one snake-case column for each of the declared ``field_names``, plus ``_id`` and ``ERROR_COLUMN``.

    A field is matched by its declared name or its snake-case form, and is null if missing from the document.
    ``nested`` lists the fields that hold arrays or subdocuments, and ``keep`` lists pass-through columns.
    """
    column_names = {name: source_name(name) for name in field_names}
    if JSON_COLUMN not in collection.columns:
        fields = rename_columns(
            collection,
            {key: column_names.get(key.strip(), key) for key in collection.columns},
        )
        if EXTRA_FIELDS_COLUMN in fields.columns:
            fields = fields.withColumn(
                ERROR_COLUMN,
                F.when(column(EXTRA_FIELDS_COLUMN).isNotNull(), EXTRA_FIELDS_REASON),
            )
        missing_columns = [
            name
            for name in (ID_COLUMN, *column_names.values(), ERROR_COLUMN)
            if name not in fields.columns
        ]
        return fields.withColumns(
            {name: F.lit(None).cast("string") for name in missing_columns}
        )

    def extract_field(name: str, key: str) -> Column:
        text = F.try_element_at(column(PARSED_COLUMN), F.lit(key))
        if name not in nested:
            return text
        # Only escape sequences can be serialized differently, so skip reparsing the document if the value has none.
        return F.when(
            text.contains("\\"), clean_json_field(JSON_COLUMN, key, text)
        ).otherwise(text)

    fields = [
        F.coalesce(
            *(extract_field(name, key) for key in dict.fromkeys((name, column_name)))
        ).alias(column_name)
        for name, column_name in column_names.items()
    ]
    corrupt_record = F.when(column(PARSED_COLUMN).isNull(), column(JSON_COLUMN)).alias(
        "unreadable_text"
    )
    parsed_df = (
        collection
        if PARSED_COLUMN in collection.columns
        else parse_documents(collection)
    )
    return parsed_df.select(
        ID_COLUMN, *keep, *fields, corrupt_record, get_parse_error().alias(ERROR_COLUMN)
    )
