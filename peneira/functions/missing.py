"""Missing-value normalization and whole-value replacement."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import (
    ColumnOrName,
    as_column,
    collection_literal,
    is_one_of,
)

# Null markers that spreadsheet and DataFrame tools write to CSV files.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Sentinel that the application form writes for an unanswered question.
UNANSWERED = "undefined"
MISSING_TOKENS = (*NULL_TOKENS, UNANSWERED)

NOT_INFORMED = "Não Informado"


def null_if_in(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Return null if the text exactly matches one of ``values``, without trimming or case folding."""
    return F.when(~is_one_of(text, values), as_column(text))


def token_to_null(text: ColumnOrName) -> Column:
    """Replace ``NULL_TOKENS`` with null."""
    return null_if_in(text, NULL_TOKENS)


def unanswered_to_null(text: ColumnOrName) -> Column:
    """Replace the form's ``UNANSWERED`` sentinel with null."""
    return null_if_in(text, [UNANSWERED])


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace both ``NULL_TOKENS`` and the ``UNANSWERED`` sentinel with null."""
    return null_if_in(text, MISSING_TOKENS)


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def nan_to_null(number: ColumnOrName) -> Column:
    return F.nanvl(as_column(number), F.lit(None))


def fill_null(text: ColumnOrName, label: str = NOT_INFORMED) -> Column:
    """Replace null with ``label``. Empty strings are left unchanged."""
    return F.coalesce(as_column(text), F.lit(label))


def keep_allowed(text: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Return the text if it exactly matches one of ``allowed``, otherwise null."""
    return F.when(is_one_of(text, allowed), as_column(text))


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace whole values using ``mapping``, leaving unmapped values unchanged."""
    text = as_column(text)
    return F.coalesce(
        F.try_element_at(collection_literal(dict(mapping), "map<string,string>"), text),
        text,
    )
