"""Maintain current student records from document batches or the change feed."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.identifiers import strip_id_punctuation
from peneira.operators.batches import split_into_batches
from peneira.operators.columns import add_null_column, select_ordered
from peneira.records.changes import (
    CHANGE_ORDER,
    STUDENT_ID,
    get_rejected_changes,
    is_delete,
    get_valid_changes,
)
from peneira.records.collections import STUDENTS
from peneira.session import run_concurrently
from peneira.sinks.destination import Destination
from peneira.sinks.indexed_table import FILE_COLUMN
from peneira.sinks.keyed_table import KeyedTable
from peneira.sinks.staging import StagedRows, stage_validated_rows
from peneira.sinks.target import Batch
from peneira.sources.documents import ID_COLUMN, documents_to_table
from peneira.sources.raw_tables import read_raw
from peneira.workspace import new_scratch_location

_TRACKED_COLUMNS = ("id_bootcamp", "status_no_bootcamp", "status_empregabilidade")


def current_students(destination: Destination) -> KeyedTable:
    """Return the table of each student's latest document, with its ``_id`` stored as ``source_id``."""
    return KeyedTable(
        destination.target, keys=[STUDENTS.business_id], order=["source_id"]
    )


def _stage_documents(documents: DataFrame) -> StagedRows:
    validated = STUDENTS.check(documents, keep=[ID_COLUMN], needs_id=True)
    return stage_validated_rows(
        new_scratch_location(documents.sparkSession, "students"), lambda: validated
    )


def _merge_staged(
    staged: StagedRows, destination: Destination, batch_id: Batch
) -> None:
    updates = select_ordered(
        staged.accepted.read(), (*STUDENTS.schema.names, ID_COLUMN)
    ).withColumnRenamed(ID_COLUMN, "source_id")
    table = current_students(destination)
    writes = [
        partial(destination.quarantine.append, staged.rejected),
        partial(table.merge_stored, updates),
    ]
    run_concurrently(updates.sparkSession, lambda write: write(batch_id), writes)
    table.files.tidy()


def merge_student_documents(
    documents: DataFrame, destination: Destination, batch_id: Batch
) -> None:
    """Upsert a batch into ``current_students``. An older document never replaces a newer one."""
    _merge_staged(_stage_documents(documents), destination, batch_id)


def upsert_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the student collection in batches and return the latest row per student."""
    destination = Destination.in_scratch(spark, "current-students")
    batches = split_into_batches(read_raw(spark, data_dir, "students"), ID_COLUMN)
    # Only the merges must run sequentially, so backfill batches are cleaned concurrently.
    for batch_number, staged in enumerate(
        run_concurrently(spark, _stage_documents, batches)
    ):
        _merge_staged(staged, destination, Batch("backfill", batch_number))
    return current_students(destination).read()


@dataclass(frozen=True)
class StudentStates:
    """Each student's state as of their latest change.

    Deletes are stored as tombstones and filtered out on read; otherwise a late-arriving, older update would
    restore a deleted student.
    """

    destination: Destination

    @property
    def last_changes(self) -> KeyedTable:
        return KeyedTable(
            self.destination.target, [STUDENT_ID], [*CHANGE_ORDER, ID_COLUMN]
        )

    def merge_snapshot(self, documents: DataFrame, batch_id: Batch) -> None:
        """Merge the initial snapshot. Its documents have no timestamp, so any change event takes precedence."""
        snapshot = documents_to_table(documents, STUDENTS.schema.names)
        inserts = snapshot.where(F.col(STUDENT_ID).isNotNull()).selectExpr(
            "*",
            "'insert' as op",
            "cast(null as timestamp_ntz) as changed_at",
            "cast(null as bigint) as change_id",
        )
        self._merge(inserts, batch_id)

    def merge_changes(self, changes: DataFrame, batch_id: Batch) -> None:
        """Apply a batch from the change feed and quarantine invalid changes."""
        self.destination.quarantine.append(get_rejected_changes(changes), batch_id)
        self._merge(add_null_column(get_valid_changes(changes), ID_COLUMN), batch_id)

    def read(self) -> DataFrame:
        """Return the current state of all non-deleted students."""
        return self.read_files(self.destination.target.part_names()).drop(FILE_COLUMN)

    def read_files(self, file_names: Collection[str]) -> DataFrame:
        """Return the non-deleted students in the given table files, with each row's file name."""
        states = self.last_changes.files.read(file_names).where(~is_delete())
        return states.select(
            STUDENT_ID, *_TRACKED_COLUMNS, "cep", "changed_at", FILE_COLUMN
        )

    def _merge(self, changes: DataFrame, batch_id: Batch) -> None:
        postal_code = strip_id_punctuation("cep").alias("cep")
        self.last_changes.merge(
            changes.select(
                STUDENT_ID,
                *_TRACKED_COLUMNS,
                postal_code,
                "op",
                *CHANGE_ORDER,
                ID_COLUMN,
            ),
            batch_id,
        )
        self.last_changes.files.tidy()


def apply_student_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the snapshot, handling late and duplicate events."""
    states = StudentStates(Destination.in_scratch(spark, "student-states"))
    states.merge_snapshot(read_raw(spark, data_dir, "students"), Batch("snapshot"))
    for batch_number, changes in enumerate(
        split_into_batches(read_raw(spark, data_dir, "student_changes"), "change_id")
    ):
        states.merge_changes(changes, Batch("feed", batch_number))
    return states.read()
