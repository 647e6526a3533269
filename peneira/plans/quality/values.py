"""Value-level audits for type violations and for correctly typed values that fail consistency checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from peneira import schemas
from peneira.functions.expressions import Cleaner, as_text, column
from peneira.functions.missing import blank_to_null, empty_to_null
from peneira.functions.typed import comma_to_point, read_double
from peneira.operators.columns import cleaned, evaluate_once, union_by_name
from peneira.operators.conform import TEXT_PARSERS
from peneira.records.applicants import get_valid_applicants
from peneira.records.collections import GRADES, is_score_in_range, missing_grade_to_null
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import (
    NEWER_EXPORT,
    OLDER_EXPORT,
    read_exports,
    read_raw,
)
from peneira.workspace import materialize, new_scratch_location

# Source name -> (declared schema, row ID column, cleaner that converts its missing-value markers to null).
TYPED_SOURCES: Mapping[str, tuple[StructType, str, Cleaner]] = {
    OLDER_EXPORT: (schemas.APPLICANTS, "row_no", blank_to_null),
    NEWER_EXPORT: (schemas.APPLICANTS, "row_no", blank_to_null),
    "grades": (schemas.GRADES, ID_COLUMN, missing_grade_to_null),
    "students": (schemas.STUDENTS, ID_COLUMN, empty_to_null),
}
SCORES = ("mediaTesteLogico", "mediaTesteTecnico", "notaDinamica")


def _type_violation(field: StructField, missing_to_null: Cleaner) -> Column:
    name = schemas.source_name(field.name)
    is_invalid = (
        cleaned(name, missing_to_null).isNotNull()
        & cleaned(name, TEXT_PARSERS[field.dataType]).isNull()
    )
    expected = (
        "integer" if field.dataType == LongType() else field.dataType.simpleString()
    )
    violation = F.struct(
        F.lit(name).alias("field"),
        column(name).alias("raw_value"),
        F.lit(expected).alias("expected"),
    )
    return F.when(is_invalid, violation)


def find_invalid_cells(
    df: DataFrame, schema: StructType, row_id: str, missing_to_null: Cleaner
) -> DataFrame:
    """Return every raw value that cannot be parsed as the numeric or boolean type declared in ``schema``."""
    violations = [
        _type_violation(field, missing_to_null)
        for field in schema
        if field.dataType in TEXT_PARSERS
    ]
    return df.select(
        as_text(row_id).alias("record"), F.inline(F.array(*violations))
    ).where("field is not null")


def write_invalid_values(
    tables: Mapping[str, DataFrame], rejects: ParquetTable
) -> DataFrame:
    """Overwrite ``rejects`` with the invalid values from the given ``TYPED_SOURCES`` tables and return its contents."""
    invalid_dfs = [
        find_invalid_cells(df, *TYPED_SOURCES[name]).select(
            F.lit(name).alias("source"), "*"
        )
        for name, df in tables.items()
    ]
    rejects.replace(union_by_name(*invalid_dfs))
    return rejects.read()


def list_unfit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that would fail type validation, so that the sources can be fixed before loading."""
    tables = {name: read_raw(spark, data_dir, name) for name in TYPED_SOURCES}
    return write_invalid_values(
        tables, ParquetTable(new_scratch_location(spark, "unfit-values"))
    )


def _consistency_checks() -> dict[str, Column]:
    """Return a predicate per check that is true when a loaded row fails it and null when its inputs are missing."""
    birth_date = column("dataNascimento")
    application_date = column("dataInscricao")
    return {
        "issued_before_birth": column("dataExpedicao") < birth_date,
        "not_born_yet": birth_date >= application_date,
        "ended_before_applied": column("dataAssinaturaDistrato").cast("date")
        < application_date,
        "score_out_of_range": F.greatest(
            *(~is_score_in_range(score) for score in SCORES)
        ),
    }


def audit_consistency(applicants: DataFrame, failures: ParquetTable) -> DataFrame:
    """Overwrite ``failures`` with the loaded rows that fail any check, and return checked and failed counts per check."""
    checks = _consistency_checks()
    failing_row = F.when(F.greatest(*checks.values()), F.struct("*")).alias(
        "failing_row"
    )
    results = materialize(
        applicants.select(
            evaluate_once(
                *(is_violation.alias(name) for name, is_violation in checks.items()),
                failing_row,
            )
        )
    )

    failed_checks = F.array_compact(
        F.array(*(F.when(column(name), name) for name in checks))
    ).alias("failed_checks")
    failures.replace(
        results.where("failing_row is not null").select("failing_row.*", failed_checks)
    )
    counts = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count(name).alias("n_checked"),
            F.count_if(name).alias("n_failed"),
        )
        for name in checks
    ]
    return results.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def check_applicant_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications with inconsistent dates or out-of-range scores, and write those rows to a separate table."""
    failures = ParquetTable(new_scratch_location(spark, "inconsistent-applicants"))
    return audit_consistency(
        get_valid_applicants(*read_exports(spark, data_dir)), failures
    )


def compute_sheet_averages(grades: DataFrame) -> DataFrame:
    """Return the mean of the loaded grades per grade sheet, with the min and max of the staff-reported averages."""
    reported_average = cleaned(
        "mediaGeral", comma_to_point, read_double, alias="stated"
    )
    return (
        grades.where("IdNotas is not null")
        .select("*", reported_average)
        .groupBy("IdNotas")
        .agg(
            F.count("nota").alias("n_grades"),
            F.avg("nota").alias("mean_grade"),
            F.min("stated").alias("stated_low"),
            F.max("stated").alias("stated_high"),
            (F.count("mediaGeral") - F.count("stated")).alias("n_unreadable"),
        )
    )


def recompute_grade_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each grade sheet's average for comparison with the averages stored as strings in the source."""
    return compute_sheet_averages(
        GRADES.loaded(
            read_raw(spark, data_dir, "grades"), ["IdNotas", "nota", "mediaGeral"]
        )
    )
