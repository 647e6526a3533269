"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import lru_cache, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Cleaner = Callable[[Column], Column]


def built_once(build: Callable) -> Callable:
    """Memoize a pure expression builder, caching its results per JVM gateway.

    Each expression node takes several Py4J calls, so without caching, building the plan for a wide table
    would take longer than running it on a small batch.
    """

    @lru_cache(maxsize=4096)
    def build_cached(_gateway, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        return build_cached(SparkContext._gateway, *args, **kwargs)

    return wrapper


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@built_once
def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(quote_identifier(name))


def as_column(value: ColumnOrName) -> Column:
    return column(value) if isinstance(value, str) else value


def as_text(value: ColumnOrName) -> Column:
    return as_column(value).cast("string")


def collection_literal(value: Any, data_type: str) -> Column:
    """Convert a Python list or dict to a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


@built_once
def _build_string_array_literal(values: tuple[str, ...]) -> Column:
    return collection_literal(values, "array<string>")


def string_array_literal(values: Iterable[str]) -> Column:
    """Return a literal array of strings."""
    return _build_string_array_literal(tuple(values))


@built_once
def literal(value: str) -> Column:
    return F.lit(value)


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Apply ``isin`` with cached literals that are reused across columns."""
    return as_column(text).isin([literal(value) for value in values])


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def let(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def fingerprint(*cols: ColumnOrName) -> Column:
    """Hash columns with SHA-256 to avoid shuffling wide values. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*map(as_column, cols))), 256))
