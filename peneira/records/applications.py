"""Applications: forms deduplicated by person and day, keeping the most recently exported one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peneira.functions.identifiers import person_number
from peneira.operators.columns import cleaned, evaluate_once, select_ordered
from peneira.operators.conform import QuarantineContext, accepted
from peneira.operators.grouping import latest_by_key
from peneira.records.applicants import (
    EXPORT_YEAR,
    check_applicants,
    cleaned_answer,
    union_exports_with_source,
)

APPLICATION_KEY = ("person_no", "dataInscricao")
# Export names sort from oldest to newest, and row numbers increase within each export.
EXPORT_ORDER = ("source", "row_no")
APPROVED, REFUSED = "Aprovado", "Reprovado"


def with_application_key(
    export_df: DataFrame, current_year: int | None = EXPORT_YEAR
) -> DataFrame:
    """Add the ``APPLICATION_KEY`` columns, either of which may be null, to raw export rows."""
    person_no = cleaned("cpf2", person_number, alias="person_no")
    return export_df.select(
        "*", evaluate_once(person_no, cleaned_answer("dataInscricao", current_year))
    )


def validate_applications(
    forms_df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    current_year: int | None = EXPORT_YEAR,
) -> DataFrame:
    """Apply ``check_applicants`` to raw rows that have the ``EXPORT_ORDER`` columns, rejecting incomplete keys."""
    context = QuarantineContext(
        source_id=F.concat_ws(":", *EXPORT_ORDER),
        problem=F.when(F.isnull("person_no"), "no person number").when(
            F.isnull("dataInscricao"), "no day"
        ),
    )
    keyed_df = with_application_key(forms_df, current_year)
    return check_applicants(
        keyed_df,
        current_year,
        columns,
        keep=(*APPLICATION_KEY, *EXPORT_ORDER, *keep),
        origin=context,
    )


def get_current_applications(
    older_df: DataFrame, newer_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each ``APPLICATION_KEY`` with its latest ``columns``, which both exports must have. No table is written."""
    valid_df = accepted(
        validate_applications(union_exports_with_source(older_df, newer_df), columns)
    )
    return latest_by_key(
        select_ordered(valid_df, (*APPLICATION_KEY, *EXPORT_ORDER, *columns)),
        APPLICATION_KEY,
        EXPORT_ORDER,
    ).drop(*EXPORT_ORDER)
