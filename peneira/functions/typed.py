"""Strict parsers for numbers and booleans. Each returns null for invalid input.

A plain cast is too permissive for ingestion: it accepts ``Infinity``, ``1d``, hexadecimal and control characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_column, matches

INTEGER_PATTERN = " *[+-]?[0-9]+ *"
DOUBLE_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")


def read_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return F.when(matches(text, INTEGER_PATTERN), as_column(text).try_cast("bigint"))


def read_double(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = as_column(text).try_cast("double")
    return F.when(
        matches(text, DOUBLE_PATTERN) & (F.abs(number) < float("inf")), number
    )


def read_boolean(text: ColumnOrName) -> Column:
    """Parse a boolean from ``TRUE_TOKENS`` or ``FALSE_TOKENS``, ignoring case."""
    is_true, is_false = (
        matches(text, f"(?i) *(?:{'|'.join(tokens)}) *")
        for tokens in (TRUE_TOKENS, FALSE_TOKENS)
    )
    return F.when(is_true, True).when(is_false, False)


def comma_to_point(text: ColumnOrName) -> Column:
    """Replace a decimal comma, as in ``7,5``, with a point so that ``read_double`` can parse it."""
    return F.replace(as_column(text), F.lit(","), F.lit("."))
