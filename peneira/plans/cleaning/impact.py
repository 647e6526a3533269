"""Measure the impact of applicant cleaning with cell-level outcome counts and samples for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from peneira.functions.cleaners import normalize_course
from peneira.functions.expressions import (
    as_text,
    column,
    is_one_of,
    string_array_literal,
)
from peneira.functions.missing import blank_to_null
from peneira.operators.columns import cleaned, with_column_once
from peneira.operators.conform import accepted
from peneira.operators.grouping import (
    unpivot_columns,
    count_rows,
    sum_where,
    top_per_group,
    pad_with_labels,
)
from peneira.plans.cleaning.dictionaries import clean_by_field
from peneira.records.applicants import (
    COURSE_COLUMN,
    TEXT_CLEANERS,
    select_answers,
    check_applicants,
    merge_exports,
)
from peneira.schemas import APPLICANTS, EXPORT_COLUMNS, source_name
from peneira.sources.raw_tables import OLDER_EXPORT, read_exports, read_raw
from peneira.workspace import materialize

CLEANING_OUTCOMES = ("blank", "filled", "lost", "changed", "kept")
SAMPLE_SIZE = 50


def count_cell_outcomes(merged: DataFrame) -> DataFrame:
    """Count the loaded cells with each of the ``CLEANING_OUTCOMES``, per column of the merged exports."""
    raw_cells = F.array(*(cleaned(name, blank_to_null) for name in EXPORT_COLUMNS))
    loaded = accepted(
        check_applicants(with_column_once(merged, "before", raw_cells), keep=["before"])
    )
    loaded_cells = F.array(*(cleaned(name, as_text) for name in APPLICANTS.names))
    zipped_cells = F.arrays_zip(
        string_array_literal(EXPORT_COLUMNS).alias("field"),
        "before",
        loaded_cells.alias("after"),
    )

    before, after = column("before"), column("after")
    text_fields = [
        source_name(field.name)
        for field in APPLICANTS
        if field.dataType == StringType()
    ]
    outcome = (
        F.when(before.isNull(), F.when(after.isNull(), "blank").otherwise("filled"))
        .when(after.isNull(), "lost")
        .when((before != after) & is_one_of("field", text_fields), "changed")
        .otherwise("kept")
    )
    counts = count_rows(
        loaded.select(F.inline(zipped_cells)), ["field", outcome.alias("fate")]
    )
    totals = [
        sum_where(column("fate") == name, "n_rows").alias(f"n_{name}")
        for name in CLEANING_OUTCOMES
    ]
    report = (
        pad_with_labels(counts, "field", EXPORT_COLUMNS).groupBy("field").agg(*totals)
    )
    return report.withColumn(
        "lost_share", F.expr("try_divide(n_lost, n_lost + n_changed + n_kept)")
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per applicant column, the values that the load keeps, changes, fills or silently sets to null."""
    return count_cell_outcomes(merge_exports(*read_exports(spark, data_dir)))


def sample_of_changes(
    export: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` changed cells from each cleaned text column.

    Cells are ranked by a seeded hash of their row number, so the sample does not depend on input order.
    """
    cleaners = {**TEXT_CLEANERS, COURSE_COLUMN: normalize_course}
    fields = list(cleaners)
    raw_values = unpivot_columns(
        select_answers([export], fields, keep=["row_no"]), fields, keep=["row_no"]
    ).where("raw_value is not null")
    cleaned_values = with_column_once(raw_values, "cleaned", clean_by_field(cleaners))
    changed = materialize(cleaned_values.where("not cleaned <=> raw_value"))

    sample_order = [F.xxhash64(F.lit(seed), "field", "row_no"), column("row_no")]
    sampled = top_per_group(changed, ["field"], sample_order, size, rank_as="place")
    # Small enough to broadcast: one row per cleaned column.
    population_sizes = F.broadcast(count_rows(changed, ["field"], "n_population"))
    return sampled.join(population_sizes, "field").select(
        "field", "row_no", "raw_value", "cleaned", "n_population"
    )


def sample_changed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a fixed-size random sample of changed values from each cleaned text column for manual review."""
    return sample_of_changes(read_raw(spark, data_dir, OLDER_EXPORT, spread=True))
