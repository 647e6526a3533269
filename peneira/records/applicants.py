"""Align and deduplicate the application form exports, and clean their 46 answer columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peneira.functions.cleaners import (
    normalize_country,
    normalize_course,
    normalize_yes_no,
)
from peneira.functions.dates import form_date, signature_time
from peneira.functions.expressions import Cleaner, column, fingerprint
from peneira.functions.identifiers import zero_pad_code
from peneira.functions.missing import blank_to_null, empty_to_null, token_to_null
from peneira.functions.text import title_case, upper_case
from peneira.operators.columns import (
    add_null_column,
    apply_to_columns,
    cleaned,
    distinct_rows,
    drop_by_position,
    evaluate_once,
    rename_columns,
    select_or_null,
    select_ordered,
    union_by_name,
)
from peneira.operators.conform import (
    TEXT_PARSERS,
    QuarantineContext,
    ColumnSpec,
    accepted,
    conform,
)
from peneira.operators.sizes import fits_broadcast
from peneira.schemas import (
    APPLICANT_HEADERS,
    APPLICANTS,
    EXPORT_COLUMNS,
    project_schema,
    source_name,
)
from peneira.sources.raw_tables import EXPORTS
from peneira.sources.source import EXTRA_FIELDS_COLUMN, EXTRA_FIELDS_REASON
from peneira.workspace import materialize

# The year the stored exports were extracted. A date in a later year is a typo.
EXPORT_YEAR = 2024

TEXT_CLEANERS: Mapping[str, Cleaner] = {
    "cidade": title_case,
    "bairro": title_case,
    "logradouro": title_case,
    "status_inscricao": title_case,
    "chapa_parceiro": title_case,
    "lideranca_parceiro": title_case,
    "nome2": title_case,
    "orgao_expedidor": upper_case,
    "esta_empregado": normalize_yes_no,
    "pais": normalize_country,
    "cep": zero_pad_code,
}
COURSE_COLUMN = "curso_formacao"
_COURSE = "cursoFormacao"
_STANDARD_COURSE = "_standard_course"
DATE_COLUMNS = ("data_nascimento", "data_expedicao", "data_inscricao")
SIGNATURE_COLUMN = "data_assinatura_distrato"
# Numeric and boolean columns, where an unparseable value causes the whole row to be rejected.
STRICT_COLUMNS = tuple(
    field.name for field in APPLICANTS if field.dataType in TEXT_PARSERS
)


@cache
def _build_recipes(current_year: int | None) -> Mapping[str, ColumnSpec]:
    parse_date = partial(form_date, current_year=current_year)
    cleaners = {
        **dict.fromkeys(EXPORT_COLUMNS, (blank_to_null,)),
        **{name: (blank_to_null, cleaner) for name, cleaner in TEXT_CLEANERS.items()},
        # Normalization can strip these two down to an empty string.
        "pais": (blank_to_null, normalize_country, empty_to_null),
        COURSE_COLUMN: (blank_to_null, normalize_course, empty_to_null),
        **dict.fromkeys(DATE_COLUMNS, (parse_date,)),
        SIGNATURE_COLUMN: (signature_time,),
    }
    return {
        name: ColumnSpec(source, cleaners[source])
        for name, source in zip(APPLICANTS.names, EXPORT_COLUMNS)
    }


def cleaned_answer(name: str, current_year: int | None = EXPORT_YEAR) -> Column:
    """Build the cleaned target column ``name`` from a raw export row. Numbers and booleans remain strings."""
    return _build_recipes(current_year)[name].build(name)


def check_applicants(
    rows: DataFrame,
    current_year: int | None = EXPORT_YEAR,
    columns: Iterable[str] | None = None,
    keep: Sequence[str] = (),
    origin: QuarantineContext = QuarantineContext(),
) -> DataFrame:
    """Clean and ``conform`` raw export rows. If ``columns`` is given, build only those and ``STRICT_COLUMNS``."""
    schema = project_schema(
        APPLICANTS, None if columns is None else (*columns, *STRICT_COLUMNS)
    )
    column_specs = _build_recipes(current_year)
    if _STANDARD_COURSE in rows.columns:
        column_specs = {**column_specs, _COURSE: ColumnSpec(_STANDARD_COURSE)}
        origin = origin._replace(
            record=F.struct(*map(column, rows.drop(_STANDARD_COURSE).columns))
        )
    if EXTRA_FIELDS_COLUMN in rows.columns:
        rejection_reason = F.when(
            column(EXTRA_FIELDS_COLUMN).isNotNull(), EXTRA_FIELDS_REASON
        ).otherwise(origin.problem)
        origin = origin._replace(problem=rejection_reason)
    return conform(rows, schema, column_specs, keep, origin)


def with_normalized_courses(stored_df: DataFrame) -> DataFrame:
    """Precompute course normalization, the most expensive step of ``check_applicants``, once per distinct course.

    If the lookup table is too large to broadcast, return the input unchanged, since a shuffle would cost more.
    """
    raw_course = column(COURSE_COLUMN)
    normalized_course = _build_recipes(None)[_COURSE].build(_STANDARD_COURSE)
    lookup_df = materialize(
        stored_df.select(raw_course)
        .distinct()
        .select(raw_course.alias("_raw"), normalized_course)
    )
    if not fits_broadcast(lookup_df):
        return stored_df
    return stored_df.join(
        F.broadcast(lookup_df), raw_course.eqNullSafe(column("_raw")), "left"
    ).drop("_raw")


def normalize_headers(
    export_df: DataFrame, headers: Mapping[str, str] = APPLICANT_HEADERS
) -> DataFrame:
    """Rename an export's raw headers to their snake_case column names."""
    return rename_columns(
        export_df, {header: source_name(name) for header, name in headers.items()}
    )


def export_names(
    found: Sequence[str], headers: Mapping[str, str] = APPLICANT_HEADERS
) -> list[str]:
    """Map an export file's raw headers to column names. The first column is the row number, whatever its header."""
    return [
        "row_no",
        *(
            source_name(headers[header]) if header in headers else header
            for header in found[1:]
        ),
    ]


def union_exports(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
    """Union the 46 answer columns of both exports, converting null tokens to null.

    Each export's leading row number is dropped because it would prevent deduplication. The newer form no longer
    asks for the mother's name.
    """
    names = [
        *EXPORT_COLUMNS,
        *{EXTRA_FIELDS_COLUMN} & {*older_df.columns, *newer_df.columns},
    ]
    unnumbered_dfs = (
        drop_by_position(df, 0) if df.columns else df for df in (older_df, newer_df)
    )
    older_df, newer_df = (select_or_null(df, names) for df in unnumbered_dfs)
    combined_df = union_by_name(older_df, add_null_column(newer_df, "nome_mae"))
    return apply_to_columns(combined_df, token_to_null, EXPORT_COLUMNS)


def merge_exports(
    older_df: DataFrame, newer_df: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Deduplicate the output of ``union_exports``. Rows that would only match after cleaning are all kept."""
    return distinct_rows(union_exports(older_df, newer_df), count_as)


def validate_merged_exports(
    older_df: DataFrame,
    newer_df: DataFrame,
    columns: Sequence[str] | None = None,
    current_year: int | None = EXPORT_YEAR,
) -> DataFrame:
    """Deduplicate the exports as ``merge_exports`` does, then apply ``check_applicants``.

    If ``columns`` is given, duplicates are detected by a row fingerprint, so unused columns are never shuffled.
    """
    df = union_exports(older_df, newer_df)
    if columns is not None:
        required_columns = [
            column(source_name(name))
            for name in dict.fromkeys((*columns, *STRICT_COLUMNS))
        ]
        df = df.select(
            *required_columns,
            evaluate_once(fingerprint(*EXPORT_COLUMNS).alias("fingerprint")),
        )
    return check_applicants(distinct_rows(df), current_year, columns)


def get_valid_applicants(
    older_df: DataFrame, newer_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows that loading the stored exports would write, optionally projected to ``columns``."""
    return select_ordered(
        accepted(validate_merged_exports(older_df, newer_df, columns)),
        columns or APPLICANTS.names,
    )


def union_exports_with_source(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
    """Union both raw exports, keeping duplicates and ``row_no``, and add the export name as ``source``."""
    return union_by_name(
        *(
            df.withColumn("source", F.lit(name))
            for name, df in zip(EXPORTS, (older_df, newer_df))
        )
    )


def select_answers(
    export_dfs: Sequence[DataFrame], names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the named raw columns from all exports, keeping duplicates and converting all blank values to null."""
    return union_by_name(*export_dfs).select(
        *map(column, keep), *(cleaned(name, blank_to_null) for name in names)
    )
