"""Operators that select, rename, align and clean columns. Only ``distinct_rows`` shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from peneira.functions.expressions import (
    Cleaner,
    built_once,
    column,
    collection_literal,
)
from peneira.functions.missing import nan_to_null


@built_once
def cleaned(name: str, *cleaners: Cleaner, alias: str | None = None) -> Column:
    """Apply the pure ``cleaners`` to column ``name`` in order, keeping its name unless ``alias`` is given."""
    return reduce(lambda value, clean: clean(value), cleaners, column(name)).alias(
        alias or name
    )


def apply_to_columns(df: DataFrame, clean: Cleaner, names: Iterable[str]) -> DataFrame:
    """Apply one cleaner to several columns in a single projection."""
    return df.withColumns({name: cleaned(name, clean) for name in names})


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return apply_to_columns(df, nan_to_null, float_cols)


def drop_if_present(df: DataFrame, *names: str) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*names)


def drop_by_position(df: DataFrame, position: int) -> DataFrame:
    """Drop the column at ``position``, regardless of its name."""
    names = {f"_{index}": name for index, name in enumerate(df.columns)}
    drop_alias = list(names)[position]
    return (
        df.toDF(*names)
        .drop(drop_alias)
        .toDF(*(name for alias, name in names.items() if alias != drop_alias))
    )


def add_null_column(df: DataFrame, name: str, data_type: str = "string") -> DataFrame:
    """Add a null column, replacing any existing column with the same name."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name. Entries for missing columns are ignored."""
    names = [new_names.get(name, name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def select_ordered(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, raising an error if any is missing."""
    names = list(names)
    return df if names == df.columns else df.select(*map(column, names))


def select_or_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, adding missing ones as null string columns."""
    names, existing_cols = list(names), df.columns
    missing_cols = {
        name: F.lit(None).cast("string") for name in names if name not in existing_cols
    }
    return select_ordered(df.withColumns(missing_cols) if missing_cols else df, names)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. The first sets the column order."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_rows(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and optionally add each row's occurrence count as ``count_col``.

    Duplicates are combined within each task before the shuffle, so a heavily repeated row does not cause skew.
    """
    if count_col is None:
        return df.distinct()
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias(count_col))


def evaluate_once(*exprs: Column) -> Column:
    """Wrap expensive, aliased expressions so they are evaluated once. Use at most one such group per ``select``.

    The optimiser would otherwise inline them into every downstream filter and infer constraints from their
    subexpressions, which can take time exponential in the number of subexpressions.
    """
    return F.inline(F.array(F.struct(*exprs)))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once; see ``evaluate_once``."""
    return df.select("*", evaluate_once(expr.alias(name)))


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a short list of records. ``schema`` is DDL, such as ``name string, n bigint``."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(collection_literal(list(records), f"array<struct<{schema}>>"))
    )
