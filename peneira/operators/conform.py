"""Binding rows to a declared schema, and telling the rows that fit from those that do not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from peneira.functions.dates import as_utc
from peneira.functions.expressions import Cleaner, as_text, built_once, column
from peneira.functions.nested import to_json_text
from peneira.functions.typed import read_boolean, read_double, read_integer
from peneira.operators.columns import cleaned, with_column_once

IS_VALID = "fits"
REJECTION_REASON = "rejection"
QUARANTINE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("source_id", "reason", "record")]
)
TEXT_PARSERS = {
    DoubleType(): read_double,
    LongType(): read_integer,
    BooleanType(): read_boolean,
}

_PARSED_VALUES = "_readings"


class ColumnSpec(NamedTuple):
    """How a declared column is made from a raw one.

    The cleaners must give the declared type, except that numbers and booleans are left as text to be checked.
    """

    source: str
    cleaners: tuple[Cleaner, ...] = ()

    def build(self, name: str) -> Column:
        return cleaned(self.source, *self.cleaners, alias=name)


class QuarantineContext(NamedTuple):
    """What the quarantine should know of a row.

    ``record`` is a struct and defaults to the whole raw row. ``problem`` is a reason, known already, to reject
    the row, and null where there is none.
    """

    source_id: Column | None = None
    record: Column | None = None
    problem: Column | None = None


def get_cast_cleaners(
    found: DataType, declared: DataType
) -> tuple[Cleaner, ...] | None:
    """The cleaners for a ``Recipe`` that only changes the type; None if a date or time would need checking."""
    if declared in TEXT_PARSERS:
        return (as_text,)
    if found == declared:
        return ()
    if declared == StringType():
        return (
            (to_json_text,)
            if isinstance(found, (ArrayType, MapType, StructType))
            else (as_text,)
        )
    return None


@built_once
def _build_checked_conversion(
    name: str, recipe: ColumnSpec, declared: DataType
) -> tuple[Column, Column, Column]:
    """A conversion that can fail, its result once stored in ``_READINGS``, and the reason if it failed."""
    given = recipe.build(name)
    if declared in TEXT_PARSERS:
        reading = TEXT_PARSERS[declared](given)
    else:
        reading = (
            as_utc(given.try_cast("timestamp_ntz"))
            if declared == TimestampType()
            else given.try_cast(declared)
        )
    result = column(_PARSED_VALUES)[name]
    reason = F.when(
        result.isNull() & given.isNotNull(), f"{name} is no {declared.simpleString()}"
    )
    return reading.alias(name), result.alias(name), reason


def conform(
    rows: DataFrame,
    schema: StructType,
    recipes: Mapping[str, ColumnSpec] | None = None,
    keep: Sequence[str] = (),
    origin: QuarantineContext = QuarantineContext(),
) -> DataFrame:
    """Clean ``rows`` by ``recipes`` and check them against ``schema`` in one projection, without dropping any.

    A declared column without a recipe binds by trimmed name and is null if absent; nested values declared as
    text become JSON. The result holds the ``keep`` columns, the declared ones, ``fits``, and for a row that
    does not fit a ``rejection`` in the shape of ``QUARANTINE_SCHEMA``.
    """
    no_text = F.lit(None).cast("string")
    present = {field.name.strip(): field for field in rows.schema}
    values = []
    readings = []
    reasons = [no_text if origin.problem is None else origin.problem]
    for field in schema:
        name, declared = field.name, field.dataType
        recipe = (recipes or {}).get(name)
        can_fail = declared in TEXT_PARSERS
        if recipe is None and name in present:
            cleaners = get_cast_cleaners(present[name].dataType, declared)
            recipe = ColumnSpec(present[name].name, cleaners or ())
            can_fail = can_fail or cleaners is None

        if recipe is None:
            values.append(F.lit(None).cast(declared).alias(name))
        elif can_fail:
            reading, result, reason = _build_checked_conversion(name, recipe, declared)
            readings.append(reading)
            values.append(result)
            reasons.append(reason)
        else:
            values.append(recipe.build(name))

    fits = F.coalesce(*reasons).isNull()
    details = {
        "source_id": no_text if origin.source_id is None else as_text(origin.source_id),
        "reason": F.concat_ws("; ", *reasons),
        "record": F.to_json(
            F.struct(*map(column, rows.columns))
            if origin.record is None
            else origin.record
        ),
    }
    # Guarding each field rather than the struct lets a reader of only the reasons prune the raw record away.
    rejection = F.struct(
        *(F.when(~fits, detail).alias(name) for name, detail in details.items())
    )
    read = (
        with_column_once(rows, _PARSED_VALUES, F.struct(*readings))
        if readings
        else rows
    )
    return read.select(
        *map(column, keep),
        *values,
        fits.alias(IS_VALID),
        rejection.alias(REJECTION_REASON),
    )


def accepted(checked: DataFrame) -> DataFrame:
    """The rows of a ``conform`` result that fit."""
    return checked.where(column(IS_VALID)).drop(IS_VALID, REJECTION_REASON)


def rejected(checked: DataFrame) -> DataFrame:
    """The other rows of a ``conform`` result, as the quarantine stores them."""
    return checked.where(~column(IS_VALID)).select(f"{REJECTION_REASON}.*")
