"""Composite cleaning functions that the load jobs apply to free-text answers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.encoding import repair_mojibake
from peneira.functions.expressions import ColumnOrName, as_column, let
from peneira.functions.missing import fill_null, keep_allowed, recode
from peneira.functions.rules import Replacements, replace_terms
from peneira.functions.text import capitalize, lower_case, strip, title_case
from peneira.functions.vocabulary import COURSE_RULES

# Allowed answers to a yes/no question. The accented "não" is not included.
YES_NO = ("sim", "nao")
# Maps foreign spellings to the canonical country name.
COUNTRY_SPELLINGS = {"brazil": "brasil", "brasilien": "brasil"}
COUNTRY_NOT_INFORMED = "Não informado"


def repaired_title(text: ColumnOrName) -> Column:
    """Repair mojibake, then apply title case."""
    return title_case(repair_mojibake(text))


def clean_text(text: ColumnOrName) -> Column:
    """Apply ``repaired_title`` and fill nulls with a placeholder."""
    return fill_null(repaired_title(text))


def normalize_yes_no(text: ColumnOrName, allowed: Iterable[str] = YES_NO) -> Column:
    """Normalize an answer to ``Sim``, ``Nao`` or null, ignoring case and surrounding whitespace."""
    return let(
        lower_case(strip(text)),
        lambda answer: capitalize(keep_allowed(answer, allowed)),
    )


def normalize_country(text: ColumnOrName) -> Column:
    """Normalize and capitalize a country name. An email address in the field is replaced with a placeholder."""
    country = let(
        lower_case(strip(text)),
        lambda name: capitalize(recode(name, COUNTRY_SPELLINGS)),
    )
    return F.when(as_column(text).contains("@"), COUNTRY_NOT_INFORMED).otherwise(
        country
    )


def preprocess_course_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a course name before the replacement rules are applied."""
    return lower_case(strip(text))


def normalize_course(text: ColumnOrName, rules: Replacements = COURSE_RULES) -> Column:
    """Normalize a course name: fix typos, expand abbreviations, apply title case and fill nulls with a placeholder."""
    return fill_null(
        title_case(
            replace_terms(preprocess_course_name(text), rules, ignore_case=False)
        )
    )
