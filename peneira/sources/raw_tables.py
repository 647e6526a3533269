"""Readers for the data folder, which has one Parquet table per raw source at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from peneira import schemas
from peneira.sources.source import Source

OLDER_EXPORT = "applicants_a"
NEWER_EXPORT = "applicants_b"
EXPORTS = (OLDER_EXPORT, NEWER_EXPORT)
COLLECTIONS = ("students", "education_docs", "grades", "bootcamps")


def _build_fields_ddl(field_names: Iterable[str], **type_overrides: str) -> str:
    return ", ".join(
        f"{name} {type_overrides.get(name, 'string')}"
        for name in map(schemas.source_name, field_names)
    )


# Explicit schemas avoid schema inference from the file footers, and let the same tables be read as streams.
RAW_SCHEMAS = {
    OLDER_EXPORT: "row_no bigint, " + _build_fields_ddl(schemas.EXPORT_COLUMNS),
    NEWER_EXPORT: "row_no bigint, " + _build_fields_ddl(schemas.SHARED_EXPORT_COLUMNS),
    "applicant_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "students": "_id string, "
    + _build_fields_ddl(
        schemas.STUDENTS.names,
        idiomas="array<string>",
        experiencia_profissional="array<struct<empresa:string,cargo:string,inicio:string,fim:string>>",
    ),
    "education_docs": "_id string, doc_json string",
    "grades": f"_id string, {_build_fields_ddl(schemas.GRADES.names)}, created_at timestamp_ntz",
    "student_changes": (
        "change_id bigint, id_estudante string, op string, changed_at timestamp_ntz, id_bootcamp string, "
        "status_no_bootcamp string, status_empregabilidade string, cep string"
    ),
    "bootcamps": "_id string, " + _build_fields_ddl(schemas.BOOTCAMPS.names),
    "cleaning_rules": "rule_id bigint, field_name string, match_kind string, find_text string, new_text string",
}


def raw_source(data_dir: str, name: str) -> Source:
    return Source(
        f"{str(data_dir).rstrip('/')}/{name}.parquet", schema=RAW_SCHEMAS[name]
    )


def read_raw(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one raw table. See ``Source.read`` for ``spread``."""
    return raw_source(data_dir, name).read(spark, spread)


def read_exports(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the older and newer applicant exports, in that order."""
    return read_raw(spark, data_dir, OLDER_EXPORT, spread), read_raw(
        spark, data_dir, NEWER_EXPORT, spread
    )
