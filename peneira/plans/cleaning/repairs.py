"""Repair strings in nested lists and impute missing values from other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.encoding import repair_mojibake
from peneira.functions.identifiers import POSTAL_CODE_LENGTH
from peneira.functions.nested import clean_json_strings
from peneira.operators.columns import evaluate_once, with_column_once
from peneira.operators.grouping import unpivot_columns, count_rows, most_frequent
from peneira.operators.skew import lookup
from peneira.records.applicants import cleaned_answer
from peneira.records.education import (
    TEXT_FIELDS,
    is_non_string,
    parse_education,
    raw_field,
)
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import OLDER_EXPORT, read_raw

SECTOR_LENGTH = 5


def repair_list_fields(documents: DataFrame) -> DataFrame:
    """Repair mojibake in list-valued education text fields, returning one row per document and field."""
    list_columns = [
        F.when(
            raw_field(key).startswith("[") & is_non_string(key), raw_field(key)
        ).alias(key)
        for key in TEXT_FIELDS
    ]
    unpivoted = unpivot_columns(
        parse_education(documents, TEXT_FIELDS).select(ID_COLUMN, *list_columns),
        TEXT_FIELDS,
        keep=[ID_COLUMN],
    )
    repair_expr = clean_json_strings("raw_value", repair_mojibake)
    return with_column_once(
        unpivoted.where("raw_value is not null"), "result", repair_expr
    ).selectExpr(
        f"{ID_COLUMN} as source_id",
        "field",
        "result.json as repaired",
        "result.n_strings",
        "result.n_changed",
    )


def repair_education_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake in list-valued education fields, preserving element order and nesting."""
    return repair_list_fields(read_raw(spark, data_dir, "education_docs", spread=True))


def impute_city_by_sector(export: DataFrame) -> DataFrame:
    """Return each raw export row's postal sector and city, imputing missing cities with the sector's mode."""
    postal_code = cleaned_answer("cep")
    sector = F.when(
        F.length(postal_code) == POSTAL_CODE_LENGTH,
        F.substring(postal_code, 1, SECTOR_LENGTH),
    )
    addresses = export.select(
        "row_no",
        evaluate_once(sector.alias("sector"), cleaned_answer("cidade").alias("given")),
    )

    city_counts = count_rows(
        addresses.dropna(subset=["sector", "given"]), ["sector", "given"]
    )
    sector_modes = city_counts.groupBy("sector").agg(
        most_frequent("given", "n_rows").alias("usual")
    )
    reported_city = F.col("given")
    mode_city = F.col("usual")
    return lookup(addresses, sector_modes, ["sector"], spread_by=["row_no"]).select(
        "row_no",
        "sector",
        F.coalesce(reported_city, mode_city).alias("cidade"),
        (reported_city.isNull() & mode_city.isNotNull()).alias("filled"),
        F.coalesce(reported_city != mode_city, F.lit(False)).alias("disagrees"),
    )


def fill_city_from_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing cities with the postal sector's most frequent city, and flag cities that differ from it."""
    return impute_city_by_sector(read_raw(spark, data_dir, OLDER_EXPORT, spread=True))
