"""Type inference for string columns, using all values rather than a sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import column, matches
from peneira.functions.missing import token_to_null
from peneira.functions.typed import DOUBLE_PATTERN, read_double, read_integer
from peneira.operators.columns import apply_to_columns, text_columns
from peneira.operators.grouping import (
    unpivot_columns,
    count_rows,
    sum_where,
    pad_with_labels,
)


def _infer_cell_type(text: Column) -> Column:
    is_integer = read_integer(text).isNotNull()
    numeric_type = (
        F.when(
            is_integer,
            F.when(text.rlike(r"\A0[0-9]"), "leading_zero").otherwise("integer"),
        )
        .when(read_double(text).isNotNull(), "double")
        .otherwise("text")
    )
    return (
        F.when(text.isNull(), "missing")
        .when(matches(text, DOUBLE_PATTERN), numeric_type)
        .when(matches(text, "(?i)true|false"), "boolean")
        .otherwise("text")
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Return the narrowest type that holds all values of each string column, with value counts by type."""
    names = text_columns(df)
    counts = count_rows(
        unpivot_columns(df, names),
        ["field", _infer_cell_type(column("raw_value")).alias("kind")],
    )
    kinds_by_metric = {
        "n_missing": ["missing"],
        "n_integer": ["integer", "leading_zero"],
        "n_double": ["double"],
        "n_boolean": ["boolean"],
        "n_text": ["text"],
        "n_leading_zero": ["leading_zero"],
    }
    totals = [
        sum_where(column("kind").isin(kinds), "n_rows").alias(name)
        for name, kinds in kinds_by_metric.items()
    ]
    inferred_type = (
        F.when(F.expr("n_integer + n_double + n_boolean + n_text = 0"), "empty")
        .when(F.expr("n_double + n_boolean + n_text = 0"), "bigint")
        .when(F.expr("n_boolean + n_text = 0"), "double")
        .when(F.expr("n_integer + n_double + n_text = 0"), "boolean")
        .otherwise("string")
    )
    report = pad_with_labels(counts, "field", names).groupBy("field").agg(*totals)
    return report.select("field", inferred_type.alias("inferred"), *kinds_by_metric)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Replace null tokens with null, then cast all-numeric or all-boolean string columns to their inferred type.

    The load jobs do not use this, because it would strip the leading zeros from tax ids and postal codes.
    """
    cleaned_df = apply_to_columns(df, token_to_null, text_columns(df))
    types_df = (
        infer_types(cleaned_df)
        .where("inferred not in ('string', 'empty')")
        .select("field", "inferred")
    )
    return cleaned_df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types_df.collect()}
    )
