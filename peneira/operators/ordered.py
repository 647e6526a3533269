"""Skew-tolerant window operations over ordered groups, including groups too large for one task.

A standard window sorts each group in a single task. Here, hot-key groups are first range-partitioned into
consecutive chunks. Windows then run per chunk, and a summary table with one row per chunk propagates results
across chunk boundaries. All other groups use a standard window, with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.operators.columns import union_by_name
from peneira.operators.sizes import shuffle_partitions
from peneira.operators.skew import find_hot_keys, join_null_safe, salt_bucket_count
from peneira.workspace import materialize

_CHUNK = "_chunk"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    adds_up: bool
    looks_ahead: bool

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the window expression over a group, or over one chunk of it."""
        # Look ahead by reversing the sort order, because an unbounded-following frame takes quadratic time.
        sort_cols = [
            column(name).desc() if self.looks_ahead else column(name) for name in order
        ]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            F.sum(self.value) if self.adds_up else F.last(self.value, ignorenulls=True)
        ).over(window)

    def of_whole_chunk(self, order: Sequence[str]) -> Column:
        """Return a chunk's partial aggregate, to be propagated across chunk boundaries."""
        if self.adds_up:
            return F.sum(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def combine(self, *partials: Column) -> Column:
        """Merge partial results from the current chunk and the other chunks, given nearest first."""
        if self.adds_up:
            return sum(F.coalesce(partial, F.lit(0)) for partial in partials)
        return F.coalesce(*partials)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null value before the current row."""
    return RunningAggregate(value, adds_up=False, looks_ahead=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null value after the current row."""
    return RunningAggregate(value, adds_up=False, looks_ahead=True)


def total_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, adds_up=True, looks_ahead=False)


def total_after(value: Column) -> RunningAggregate:
    """Return the sum over the following rows, or 0 if there are none."""
    return RunningAggregate(value, adds_up=True, looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must have no ties within a group."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Split hot-key groups into chunks. ``df`` is scanned more than once, so it should be cheap to read."""
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(df, keys, order)
        is_hot = salt_bucket_count(keys, hot_keys) > 1
        partitioned = df.where(is_hot).repartitionByRange(
            shuffle_partitions(df.sparkSession), *keys, *order
        )
        # Range bounds come from a sample, so materialise the chunks before anything depends on their ids.
        chunks = materialize(partitioned.withColumn(_CHUNK, F.spark_partition_id() + 1))
        return cls(
            union_by_name(df.where(~is_hot).withColumn(_CHUNK, F.lit(0)), chunks),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(_CHUNK)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, preserving their group and chunk assignments."""
        return replace(self, chunked=self.chunked.where(condition))

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add a column for each ``previous_non_null``, ``next_non_null``, ``total_before`` or ``total_after``."""
        if _CHUNK not in self.chunked.columns:
            exprs = {
                name: spec.combine(spec.over(self.keys, self.order))
                for name, spec in columns.items()
            }
            return replace(self, chunked=self.chunked.withColumns(exprs))

        chunk_keys = [*self.keys, _CHUNK]
        windowed = self.chunked.withColumns(
            {name: spec.over(chunk_keys, self.order) for name, spec in columns.items()}
        )
        # The broadcast has one row per hot-key chunk: at most the shuffle partition count plus the hot key count.
        joined = join_null_safe(
            windowed, F.broadcast(self._carried(columns)), chunk_keys, "left"
        )
        exprs = {
            name: spec.combine(column(name), column("_carried")[name])
            for name, spec in columns.items()
        }
        return replace(self, chunked=joined.withColumns(exprs).drop("_carried"))

    def _carried(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Return, for each hot-key chunk, the aggregates carried over from the other chunks in its group."""
        partials = [
            spec.of_whole_chunk(self.order).alias(name)
            for name, spec in columns.items()
        ]
        per_chunk = (
            self.chunked.where(column(_CHUNK) > 0)
            .groupBy(*self.keys, _CHUNK)
            .agg(*partials)
        )
        cross_chunk_exprs = [
            replace(spec, value=column(name)).over(self.keys, [_CHUNK]).alias(name)
            for name, spec in columns.items()
        ]
        return per_chunk.select(
            *self.keys, _CHUNK, F.struct(*cross_chunk_exprs).alias("_carried")
        )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
) -> DataFrame:
    """Join each row to the latest event with the same key at or before its time. Unmatched rows get nulls.

    ``row_order`` and ``event_order`` each name a time column and a unique id that breaks ties. The inputs are
    unioned and sorted instead of joined pairwise, so the work is linear even for a key with many rows and events.
    """
    event_cols = [name for name in events.columns if name != key]
    valid_events = events.where(
        column(key).isNotNull() & column(event_order[0]).isNotNull()
    ).select(
        key,
        column(event_order[0]).alias("_time"),
        column(event_order[1]).alias("_event_id"),
        F.struct(*event_cols).alias("_event"),
    )
    timeline = union_by_name(df.withColumn("_time", column(row_order[0])), valid_events)
    # Events have a null row id, and nulls sort first, so they precede rows with the same time.
    groups = OrderedGroups.of(timeline, [key], ["_time", row_order[1], "_event_id"])
    matched = groups.with_running(
        _match=previous_non_null(column("_event"))
    ).rows.where(column("_event").isNull())
    return matched.select(*map(column, df.columns), "_match.*")


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    median_as: str,
) -> DataFrame:
    """Compute the median per key from one row per distinct value with its count. No group is held in memory."""
    weight = column(count_col)
    groups = OrderedGroups.of(histogram, keys, [value_col])
    cumulative = groups.with_running(
        _below=total_before(weight), _above=total_after(weight)
    ).rows
    median_rows = cumulative.where(F.abs(column("_below") - column("_above")) <= weight)
    return median_rows.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(median_as)
    )
