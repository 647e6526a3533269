"""Export the cleaned tables as nested JSON for a document store, with one dossier per student."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from peneira import schemas
from peneira.operators.columns import union_by_name
from peneira.operators.conform import accepted
from peneira.operators.ordered import OrderedGroups, total_before
from peneira.operators.skew import join_many_to_many, lookup
from peneira.records.collections import BOOTCAMPS, GRADES, STUDENTS
from peneira.records.education import check_for_warehouse
from peneira.session import run_concurrently
from peneira.sinks.csv_files import Publication
from peneira.sinks.objects import read_objects, upload_lines
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize, new_scratch_location

log = logging.getLogger(__name__)

SOURCES = ("students", "bootcamps", "education_docs", "grades")
# Document stores limit document size, so each dossier is split into parts of at most this many records.
PART_SIZE = 1_000

_BOOTCAMP_COLUMNS = ["bootcampNome", "parceiroAssociado"]
_PART_KEYS = ["IdEstudante", "part_no"]
_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "false", "mode": "FAILFAST"}


def _record_array_type(schema: StructType) -> ArrayType:
    return ArrayType(StructType([*StructType.fromDDL(f"{ID_COLUMN} string"), *schema]))


def dossier_schema() -> StructType:
    header_schema = StructType.fromDDL(
        "bootcampNome string, parceiroAssociado string, part_no int, n_parts int"
    )
    schema = StructType([*schemas.STUDENTS, *header_schema])
    return schema.add("education", _record_array_type(schemas.EDUCATION_WAREHOUSE)).add(
        "grades", _record_array_type(schemas.GRADES)
    )


@dataclass(frozen=True)
class ExportReport:
    """Counts of exported students and documents, and of valid records omitted because they match no student."""

    n_students: int
    n_documents: int
    n_unclaimed_education: int
    n_unclaimed_grades: int


@dataclass(frozen=True)
class _StagedRecords:
    """Materialized ``rows`` for one dossier array field, with row counts per value of the join key ``link``."""

    name: str
    link: str
    rows: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, name: str, join_key: str, df: DataFrame) -> _StagedRecords:
        df = materialize(df)
        return cls(
            name,
            join_key,
            df,
            materialize(df.groupBy(join_key).agg(F.count("*").alias(f"n_{name}"))),
        )

    def counted_for(self, students: DataFrame) -> DataFrame:
        return lookup(
            students, self.counts, [self.link], spread_by=["IdEstudante"]
        ).fillna(0, f"n_{self.name}")

    def placed(self, students: DataFrame, offset_expr: str) -> DataFrame:
        """Join each record to every matching student and add its position in their dossier as ``place``."""
        records = self.rows.dropna(subset=self.link).select(
            self.link, ID_COLUMN, F.struct("*").alias(self.name)
        )
        ranked = (
            OrderedGroups.of(records, [self.link], [ID_COLUMN])
            .with_running(rank=total_before(F.lit(1)))
            .rows
        )
        student_offsets = students.selectExpr(
            self.link, "IdEstudante", f"{offset_expr} as n_before"
        )
        joined = join_many_to_many(
            ranked, student_offsets, [self.link], (ID_COLUMN, "IdEstudante")
        )
        return joined.selectExpr("IdEstudante", "n_before + rank as place", self.name)

    def n_unclaimed(self, students: DataFrame) -> int:
        unmatched = self.counts.join(
            students.select(self.link).distinct(), self.link, "left_anti"
        )
        return unmatched.agg(F.sum(f"n_{self.name}")).first()[0] or 0


def export_dossiers(
    students: DataFrame,
    bootcamps: DataFrame,
    education: DataFrame,
    grades: DataFrame,
    target: Publication,
    part_size: int = PART_SIZE,
) -> ExportReport:
    """Clean the four raw collections and atomically overwrite ``target`` with the dossiers as JSON Lines.

    A dossier lists a current student's education records, then their grades, each ordered by document ID. Large grade
    sheets are ranked in chunks and aggregated per part, so no task holds more than ``part_size`` records at once.
    """
    if part_size < 1:
        raise ValueError("part_size must be at least 1")
    valid_education = accepted(check_for_warehouse(education, keep=[ID_COLUMN])).select(
        ID_COLUMN, *schemas.EDUCATION_KEYS
    )
    valid_grades = GRADES.loaded(grades, GRADES.schema.names, keep=[ID_COLUMN])
    array_specs = [
        ("education", "IdFormacao", valid_education),
        ("grades", "IdNotas", valid_grades),
    ]
    staged_education, staged_grades = run_concurrently(
        students.sparkSession, lambda spec: _StagedRecords.of(*spec), array_specs
    )

    current_students = materialize(
        STUDENTS.current(students, STUDENTS.schema.names[1:])
    )
    enriched = lookup(
        current_students,
        BOOTCAMPS.current(bootcamps, _BOOTCAMP_COLUMNS),
        ["IdBootcamp"],
        spread_by=["IdEstudante"],
    )
    n_parts = F.expr(
        f"int(greatest(1, (n_education + n_grades + {part_size - 1}) div {part_size}))"
    )
    headers = materialize(
        staged_grades.counted_for(staged_education.counted_for(enriched)).withColumn(
            "n_parts", n_parts
        )
    )

    indexed = union_by_name(
        staged_education.placed(headers, "0"),
        staged_grades.placed(headers, "n_education"),
    )
    grouped = indexed.withColumn(
        "part_no", F.expr(f"int(place div {part_size} + 1)")
    ).groupBy(*_PART_KEYS)
    part_arrays = grouped.agg(
        *(
            F.sort_array(F.collect_list(name)).alias(name)
            for name in (staged_education.name, staged_grades.name)
        )
    )
    parts = headers.withColumn(
        "part_no", F.explode(F.sequence(F.lit(1), "n_parts"))
    ).join(part_arrays, _PART_KEYS, "left")
    documents = parts.withColumns(
        {
            name: F.coalesce(name, F.array())
            for name in (staged_education.name, staged_grades.name)
        }
    )
    json_lines = documents.select(
        F.to_json(F.struct(*dossier_schema().names), _JSON_OPTIONS).alias("line")
    )
    target.publish(lambda version_dir: upload_lines(json_lines, version_dir, ".jsonl"))

    export_counts = headers.agg(
        F.count("*"), F.coalesce(F.sum("n_parts"), F.lit(0))
    ).first()
    report = ExportReport(
        *export_counts,
        staged_education.n_unclaimed(headers),
        staged_grades.n_unclaimed(headers),
    )
    log.info("%s", report)
    return report


def read_dossiers(target: Publication) -> DataFrame:
    """Read the documents from the latest export."""
    return read_objects(target.current, "json", dossier_schema(), _JSON_OPTIONS)


def export_student_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a nested JSON dossier per student, splitting large ones, and list the records in each document."""
    target = Publication(new_scratch_location(spark, "dossiers"))
    export_dossiers(
        *(read_raw(spark, data_dir, name, spread=True) for name in SOURCES), target
    )
    return read_dossiers(target).select(
        *_PART_KEYS,
        "n_parts",
        "nome",
        *_BOOTCAMP_COLUMNS,
        F.col(f"education.{ID_COLUMN}").alias("education_ids"),
        F.col("education.curso").alias("courses"),
        F.col(f"grades.{ID_COLUMN}").alias("grade_ids"),
        F.col("grades.nota").alias("grade_values"),
    )
