"""Load grades and students from the document store's native export format, which has type-annotated values."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.operators.columns import create_small_dataframe, union_by_name
from peneira.plans.loads.collections import grade_load, student_load
from peneira.plans.loads.daily import Warehouse
from peneira.records.collections import GRADES, STUDENTS
from peneira.sources.documents import ID_COLUMN, from_json_lines
from peneira.sources.source import Source

_AUDIT_SCHEMA = (
    "source string, source_id string, IdNotas string, nota double, dataInscricao timestamp, IdEstudante string, "
    "filhos bigint, dataNascimento timestamp, n_typed int"
)


def _read_documents_with_typed_counts(spark: SparkSession, export: Source) -> DataFrame:
    lines = Source(export.path, "text", export.options).read(spark, spread=True)
    return from_json_lines(lines, count_as="n_typed")


def load_store_exports(
    spark: SparkSession, grades: Source, students: Source, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the grade and student tables from JSON Lines exports with type-annotated or plain values.

    Returns one audit row per loaded document with its IDs, numeric and date fields, and type-annotated field count.
    """
    audit_dfs = [create_small_dataframe(spark, [], _AUDIT_SCHEMA)]
    exports = {
        "grades": (grades, grade_load, GRADES),
        "students": (students, student_load, STUDENTS),
    }
    for name, (export, build_load, collection) in exports.items():
        check = partial(collection.check, keep=[ID_COLUMN], notes=["n_typed"])
        load = replace(
            build_load(spark, export),
            extract=partial(_read_documents_with_typed_counts, spark, export),
            check=check,
        )
        if (
            loaded := load.replace_and_read(warehouse.destination(load.job))
        ) is not None:
            audit_cols = [
                column for column in audit_dfs[0].columns if column in loaded.columns
            ]
            audit_dfs.append(
                loaded.select(
                    F.lit(name).alias("source"),
                    F.col(ID_COLUMN).alias("source_id"),
                    *audit_cols,
                )
            )
    return union_by_name(*audit_dfs)
