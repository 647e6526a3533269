"""Reports on the rows and values dropped during loading, and how many of them are recoverable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.cleaners import normalize_yes_no
from peneira.functions.csv_text import csv_fields
from peneira.functions.dates import (
    day_first_date,
    form_date,
    format_date,
    is_future_year,
    lenient_timestamp,
)
from peneira.functions.expressions import column, is_one_of, let
from peneira.functions.identifiers import zero_pad_code
from peneira.functions.missing import blank_to_null
from peneira.functions.text import remove_literal
from peneira.operators.columns import union_by_name, with_column_once
from peneira.operators.conform import rejected
from peneira.operators.grouping import unpivot_columns, count_rows, most_frequent
from peneira.operators.skew import lookup
from peneira.plans.cleaning.dictionaries import clean_by_field
from peneira.records.applicant_files import split_files
from peneira.records.applicants import (
    DATE_COLUMNS,
    EXPORT_YEAR,
    select_answers,
    validate_merged_exports,
)
from peneira.records.collections import GRADES, STUDENTS
from peneira.records.education import check_for_warehouse
from peneira.schemas import APPLICANT_HEADERS
from peneira.sources.raw_tables import read_exports, read_raw
from peneira.workspace import materialize

# Minimum fraction of an unknown header's values that must also occur under a known header to treat it as an alias.
MIN_ALIAS_SHARE = 0.5


def summarise_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the loads would quarantine, by source and reason, without writing anything."""
    validated = {
        "applicants": validate_merged_exports(
            *read_exports(spark, data_dir), columns=()
        ),
        "education_docs": check_for_warehouse(
            read_raw(spark, data_dir, "education_docs")
        ),
        "students": STUDENTS.check(read_raw(spark, data_dir, "students"), columns=()),
        "grades": GRADES.check(read_raw(spark, data_dir, "grades"), columns=()),
    }
    reasons = [
        rejected(df).select(F.lit(source).alias("source"), "reason")
        for source, df in validated.items()
    ]
    return count_rows(union_by_name(*reasons), ["source", "reason"])


def _recover_date(text: Column, current_year: int | None = EXPORT_YEAR) -> Column:
    """Recover dates that ``form_date`` rejects: single-digit parts, ISO format, or month-first with a day above 12."""
    parsed_date = F.coalesce(day_first_date(text), lenient_timestamp(text).cast("date"))
    valid_date = let(
        parsed_date,
        lambda date: F.when(
            ~is_future_year(F.year(date), current_year), format_date(date)
        ),
    )
    return F.when(form_date(text, current_year).isNull(), valid_date)


def _recover_postal_code(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A *[0-9]{4,5}-[0-9]{3} *\z"),
        zero_pad_code(remove_literal(text, "-")),
    )


def _recover_negative_answer(text: Column) -> Column:
    return F.when(normalize_yes_no(text, allowed=["não"]).isNotNull(), "Nao")


def salvage_lost_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recoverable answers that the applicant load sets to null, along with their recovered values."""
    parsers = {"cep": _recover_postal_code, "esta_empregado": _recover_negative_answer}
    parsers |= dict.fromkeys(DATE_COLUMNS, _recover_date)
    fields = list(parsers)
    counts = count_rows(
        unpivot_columns(select_answers(read_exports(spark, data_dir), fields), fields),
        ["field", "raw_value"],
    )
    recovered = with_column_once(counts, "salvaged", clean_by_field(parsers)).where(
        "salvaged is not null"
    )
    return recovered.select("field", "raw_value", "salvaged", "n_rows")


def find_header_aliases(files: DataFrame) -> DataFrame:
    """Return each unknown header's dropped value count and its best known-header match by value overlap, if any."""
    records = split_files(files).select(
        "headers", F.explode_outer("records").alias("record")
    )
    values = F.slice(csv_fields("record"), 2, F.size("headers"))
    header_values = records.select(
        F.inline(F.arrays_zip(column("headers").alias("header"), values.alias("value")))
    )
    counts = materialize(
        count_rows(
            header_values.where(blank_to_null("value").isNotNull()), ["header", "value"]
        )
    )

    is_known = is_one_of("header", APPLICANT_HEADERS)
    unknown = counts.where(~is_known)
    # The size of each collected list is bounded by the number of known headers.
    headers_by_value = (
        counts.where(is_known)
        .groupBy("value")
        .agg(F.collect_list("header").alias("holders"))
    )
    overlaps = (
        lookup(unknown, headers_by_value, ["value"], spread_by=["header"])
        .select("header", "n_rows", F.explode("holders").alias("known"))
        .groupBy("header", "known")
        .agg(F.sum("n_rows").alias("n_shared"))
        .groupBy("header")
        .agg(
            most_frequent("known", "n_shared").alias("closest"),
            F.max("n_shared").alias("n_shared"),
        )
    )
    totals = unknown.groupBy("header").agg(F.sum("n_rows").alias("n_values"))
    share = F.coalesce("n_shared", F.lit(0)) / column("n_values")
    alias_of = F.when(share >= MIN_ALIAS_SHARE, column("closest")).alias("alias_of")
    return totals.join(overlaps, "header", "left").select(
        "header", "n_values", alias_of, share.alias("share")
    )


def suggest_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed columns in the incoming files by value overlap, so that they can be mapped and loaded."""
    return find_header_aliases(
        read_raw(spark, data_dir, "applicant_files", spread=True)
    )
