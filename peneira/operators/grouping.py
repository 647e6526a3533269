"""Aggregations that combine map-side first, so even a very large group shuffles only a few rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peneira.functions.expressions import (
    ColumnOrName,
    as_column,
    column,
    is_one_of,
    string_array_literal,
)
from peneira.operators.columns import (
    select_ordered,
    create_small_dataframe,
    union_by_name,
)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``. Nulls sort first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*map(column, value_cols)), F.struct(*map(column, order)))
    latest_df = df.groupBy(*map(column, keys)).agg(latest.alias("_latest"))
    return select_ordered(latest_df.select(*map(column, keys), "_latest.*"), df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_as: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, ranked from 1.

    Spark applies a limit on ``row_number`` in every task before the shuffle, as long as ``limit`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_as, rank).where(column(rank_as) <= limit)


def unpivot_columns(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the string columns ``names`` into ``field`` and ``raw_value``, retaining the ``keep`` columns."""
    pairs = F.arrays_zip(
        string_array_literal(names).alias("field"),
        F.array(*map(column, names)).alias("raw_value"),
    )
    return df.select(*map(column, keep), F.inline(pairs))


def count_rows(
    df: DataFrame, keys: Sequence[ColumnOrName], count_col: str = "n_rows"
) -> DataFrame:
    """Count the rows for each combination of ``keys``."""
    return df.groupBy(*map(as_column, keys)).agg(F.count("*").alias(count_col))


def sum_where(condition: Column, weight: ColumnOrName) -> Column:
    """Sum ``weight`` over the rows that match ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(weight))), F.lit(0))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    value = as_column(value)
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(-as_column(count), value))
    )


def roll_up(
    counts: DataFrame,
    keys: Sequence[str],
    grains: Mapping[str, Sequence[str]],
    label_col: str,
    weight: str,
    *measures: Column,
) -> DataFrame:
    """Sum the positive ``weight`` and compute ``measures`` at several grains, each a named subset of ``keys``.

    Key columns outside a row's grain are null. A grain without keys yields a grand total row even for empty input.
    """
    label = F.lit(None)
    for name, grain_keys in grains.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain_keys
        )
        label = F.when(F.grouping_id() == grouping_id, name).otherwise(label)
    padded = union_by_name(
        counts,
        create_small_dataframe(counts.sparkSession, [{weight: 0}], f"{weight} bigint"),
    )
    grouped = padded.groupingSets(
        [list(grain_keys) for grain_keys in grains.values()], *keys
    )
    totals = grouped.agg(label.alias(label_col), F.sum(weight).alias(weight), *measures)
    is_overall = is_one_of(
        label_col, [name for name, grain_keys in grains.items() if not grain_keys]
    )
    return select_ordered(
        totals.where((column(weight) > 0) | is_overall),
        dict.fromkeys((label_col, *totals.columns)),
    )


def pad_with_labels(df: DataFrame, name: str, labels: Sequence[str]) -> DataFrame:
    """Add an otherwise null row per label, so that grouping by ``name`` includes labels with no data."""
    return union_by_name(
        df,
        create_small_dataframe(
            df.sparkSession, [{name: label} for label in labels], f"{name} string"
        ),
    )
