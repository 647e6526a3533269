"""Referential integrity, uniqueness and validity checks on join keys, which the source systems do not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import (
    ColumnOrName,
    as_column,
    as_text,
    column,
    fingerprint,
)
from peneira.functions.identifiers import (
    person_number,
    strip_id_punctuation,
    tax_id_verdict,
)
from peneira.functions.missing import blank_to_null
from peneira.operators.columns import cleaned, union_by_name
from peneira.records.education import HISTORY_ID, parse_education, string_field
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import NEWER_EXPORT, OLDER_EXPORT, read_raw

# Link name -> foreign key column in the students collection.
STUDENT_LINKS = {
    "bootcamp": "id_bootcamp",
    "grades": "id_notas",
    "education": "id_formacao",
}
BUSINESS_IDS = {
    "students": "id_estudante",
    "bootcamps": "id_bootcamp",
    "grades": "id_notas",
}
# Table name -> (row ID column, tax ID column).
TAX_ID_COLUMNS = {
    OLDER_EXPORT: ("row_no", "cpf2"),
    NEWER_EXPORT: ("row_no", "cpf2"),
    "students": (ID_COLUMN, "cpf"),
}


def _link_reference(
    link: str, ref_id: ColumnOrName, by_student: bool = False
) -> Column:
    return F.struct(
        F.lit(link).alias("link"),
        as_column(ref_id).alias("ref_id"),
        F.lit(by_student).alias("by_student"),
    )


def find_broken_links(
    students: DataFrame, bootcamps: DataFrame, grades: DataFrame, education: DataFrame
) -> DataFrame:
    """Return IDs that occur on only one side of a relationship. Aggregating the union of both sides avoids a join."""
    sources = [
        (
            students,
            [
                _link_reference(link, name, by_student=True)
                for link, name in STUDENT_LINKS.items()
            ],
        ),
        (bootcamps, [_link_reference("bootcamp", "id_bootcamp")]),
        (grades, [_link_reference("grades", "id_notas")]),
        (
            parse_education(education, [HISTORY_ID]),
            [_link_reference("education", string_field(HISTORY_ID))],
        ),
    ]
    references = union_by_name(
        *(df.select(F.inline(F.array(*ref_structs))) for df, ref_structs in sources)
    )
    problem = F.when(column("n_students") == 0, "unused").otherwise("dangling")
    return (
        references.where("ref_id <> ''")
        .groupBy("link", "ref_id")
        .agg(F.count_if("by_student").alias("n_students"), F.count("*").alias("n_docs"))
        .where("n_students in (0, n_docs)")
        .select("link", "ref_id", problem.alias("problem"), "n_docs")
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling foreign keys in student records, and records that no student references."""
    tables = [
        read_raw(spark, data_dir, name) for name in ("students", "bootcamps", "grades")
    ]
    return find_broken_links(
        *tables, read_raw(spark, data_dir, "education_docs", spread=True)
    )


def find_duplicate_ids(documents: DataFrame, business_id: str) -> DataFrame:
    """Return each duplicated business ID with its document count and number of distinct content versions."""
    content_hash = fingerprint(
        *(name for name in documents.columns if name not in (ID_COLUMN, "created_at"))
    )
    grouped = documents.where(column(business_id) != "").groupBy(
        column(business_id).alias("business_id"), content_hash
    )
    versions = grouped.agg(
        F.count("*").alias("n_copies"), F.max(ID_COLUMN).alias("newest")
    )
    return (
        versions.groupBy("business_id")
        .agg(
            F.sum("n_copies").alias("n_docs"),
            F.count("*").alias("n_versions"),
            F.max("newest").alias("newest_id"),
        )
        .where("n_docs > 1")
    )


def find_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business IDs in each collection, distinguishing exact duplicates from conflicting versions."""
    reports = [
        find_duplicate_ids(read_raw(spark, data_dir, table), business_id).select(
            F.lit(table).alias("source"), "*"
        )
        for table, business_id in BUSINESS_IDS.items()
    ]
    return union_by_name(*reports)


def audit_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every applicant and student tax ID (CPF), and return the cleaned CPF used as their join key."""
    tax_ids = [
        read_raw(spark, data_dir, table).select(
            F.lit(table).alias("source"),
            as_text(row_id).alias("record"),
            cleaned(tax_id, blank_to_null, strip_id_punctuation, alias="digits"),
        )
        for table, (row_id, tax_id) in TAX_ID_COLUMNS.items()
    ]
    return union_by_name(*tax_ids).select(
        "source",
        "record",
        cleaned("digits", tax_id_verdict, alias="verdict"),
        cleaned("digits", person_number, alias="person_no"),
    )
