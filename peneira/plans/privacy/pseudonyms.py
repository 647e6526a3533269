"""Pseudonymised copies of the raw tables for developers, with referential integrity preserved.

Each replacement is a deterministic function of the value and a secret. The copies therefore need no shuffle, are
consistent across tables and runs, and leave no mapping table of original values to pseudonyms.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column, is_one_of, let
from peneira.functions.identifiers import (
    person_number,
    strip_id_punctuation,
    tax_id_verdict,
)
from peneira.functions.keyed import hmac_key, other_person_number, pseudonymize
from peneira.functions.missing import MISSING_TOKENS, blank_to_null
from peneira.operators.columns import cleaned, union_by_name
from peneira.session import run_concurrently
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.staging import stage_rows
from peneira.sinks.target import MaterializedRows
from peneira.sources.raw_tables import EXPORTS, read_raw
from peneira.storage import Location
from peneira.workspace import new_scratch_location

SECRET_ENV_VAR = "PENEIRA_SECRET"
MIN_SECRET_BYTES = 16

# Free text and file names, which may contain arbitrary PII.
REDACTED_COLUMNS = (
    "observacoes",
    "objetivos",
    "pergunta_especifica",
    "foto",
    "arquivo_cid",
)
TAX_ID_COLUMNS = ("cpf", "cpf2")
# These columns are pseudonymised, as is any column whose name starts with one of PII_PREFIXES.
PII_COLUMNS = (
    "estudante_nome",
    "professor_nome",
    "telefone",
    "rua",
    "logradouro",
    "chapa_parceiro",
    "lideranca_parceiro",
)
PII_PREFIXES = ("nome", "email")

# The tables to copy, mapped to the columns included in their summary.
SUMMARY_COLUMNS = {
    **dict.fromkeys(
        EXPORTS,
        {"record": "row_no", "name": "nome2", "tax_id": "cpf2", "email": "email2"},
    ),
    "students": {"record": "_id", "name": "nome", "tax_id": "cpf", "email": "email"},
    "grades": {"record": "_id", "name": "estudante_nome"},
}
_HMAC_KEY_COLUMN = "_hmac_key"


def _tax_id_status(name: str) -> Column:
    return cleaned(
        name, blank_to_null, strip_id_punctuation, tax_id_verdict, alias="verdict"
    )


def _pseudonymize_tax_id(tax_id: Column) -> Column:
    def restore_punctuation(digits: Column) -> Column:
        return F.printf(
            F.regexp_replace(tax_id, "[0-9]", "%s"),
            *(F.substring(digits, n, 1) for n in range(1, 12)),
        )

    person_no = person_number(tax_id)
    is_placeholder = strip_id_punctuation(tax_id).rlike(r"\A([0-9])\1{10}\z")
    return (
        F.when(
            person_no.isNotNull(),
            let(
                other_person_number(column(_HMAC_KEY_COLUMN), person_no),
                restore_punctuation,
            ),
        )
        .when(is_placeholder, tax_id)
        .otherwise("x")
    )


def pseudonymise(df: DataFrame, secret: bytes) -> DataFrame:
    """Redact or pseudonymise the PII in a raw table, preserving its rows and schema.

    Missing-value tokens are left unchanged. A person's tax id keeps its punctuation and validation status.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"a secret of under {MIN_SECRET_BYTES} bytes could be guessed")
    key, pseudonyms = column(_HMAC_KEY_COLUMN), {}
    for name in df.columns:
        value = column(name)
        if name in TAX_ID_COLUMNS:
            pseudonyms[name] = _pseudonymize_tax_id(value)
        elif name in PII_COLUMNS or name.startswith(PII_PREFIXES):
            pseudonyms[name] = pseudonymize(key, value)
        elif name == "pais":
            pseudonyms[name] = F.when(
                value.contains("@"), pseudonymize(key, value)
            ).otherwise(value)
    masked = {
        name: F.when(~is_one_of(name, MISSING_TOKENS), expr).otherwise(column(name))
        for name, expr in pseudonyms.items()
    }
    redacted = {
        field.name: F.lit(None).cast(field.dataType)
        for field in df.schema
        if field.name in REDACTED_COLUMNS
    }
    return (
        df.withColumn(_HMAC_KEY_COLUMN, hmac_key(df.sparkSession, secret))
        .withColumns(masked | redacted)
        .drop(_HMAC_KEY_COLUMN)
    )


def _compute_validation_counts(df: DataFrame) -> list:
    """Compute the counts a copy must preserve: rows and distinct people per tax id status, or just rows if no tax id."""
    for name in set(TAX_ID_COLUMNS) & set(df.columns):
        return sorted(
            df.groupBy(_tax_id_status(name))
            .agg(F.count("*"), F.count_distinct(person_number(name)))
            .collect()
        )
    return [df.count()]


def write_pseudonymized_copies(
    tables: Mapping[str, DataFrame], folder: Location, secret: bytes
) -> None:
    """Overwrite each named table in ``folder`` with a pseudonymised copy, only if every copy passes validation."""

    def stage_and_validate(name: str) -> MaterializedRows:
        staged = stage_rows(
            ParquetTable(folder / name).new_folder(), pseudonymise(tables[name], secret)
        )
        if _compute_validation_counts(staged.read()) != _compute_validation_counts(
            tables[name]
        ):
            raise RuntimeError(
                f"the copy of {name} differs from it in its rows, tax id verdicts or people"
            )
        return staged

    for name, staged in zip(
        tables, run_concurrently(folder.spark, stage_and_validate, list(tables))
    ):
        ParquetTable(folder / name).replace(staged)


@cache
def _generate_ephemeral_secret() -> bytes:
    return secrets.token_bytes(32)


def pseudonymise_source_tables(
    spark: SparkSession, data_dir: str, secret: bytes | None = None
) -> DataFrame:
    """Copy the exports, students and grades with pseudonymised names, tax ids and contacts, and summarize each row.

    If neither ``secret`` nor ``PENEIRA_SECRET`` is set, a random secret is used that lasts only for this process.
    """
    folder = new_scratch_location(spark, "pseudonymised")
    secret = (
        secret
        or os.environ.get(SECRET_ENV_VAR, "").encode()
        or _generate_ephemeral_secret()
    )
    write_pseudonymized_copies(
        {
            name: read_raw(spark, data_dir, name, spread=True)
            for name in SUMMARY_COLUMNS
        },
        folder,
        secret,
    )

    def summarize_table(name: str, column_map: Mapping[str, str]) -> DataFrame:
        value_cols = [
            column(source_col).cast("string").alias(alias)
            for alias, source_col in column_map.items()
        ]
        status_cols = (
            [_tax_id_status(column_map["tax_id"])] if "tax_id" in column_map else []
        )
        return (
            ParquetTable(folder / name)
            .read()
            .select(F.lit(name).alias("source"), *value_cols, *status_cols)
        )

    return union_by_name(
        *(
            summarize_table(name, column_map)
            for name, column_map in SUMMARY_COLUMNS.items()
        )
    )
