"""Purge deleted students from the stored raw tables, along with the records that only they reference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import as_text
from peneira.functions.identifiers import person_number
from peneira.operators.columns import union_by_name
from peneira.operators.grouping import latest_by_key
from peneira.operators.skew import lookup
from peneira.records.changes import (
    CHANGE_ORDER,
    STUDENT_ID,
    is_delete,
    get_valid_changes,
)
from peneira.records.education import HISTORY_ID, parse_education, string_field
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import EXPORTS, read_raw
from peneira.storage import Location
from peneira.workspace import materialize, new_scratch_location

# Placeholder sheet id for grades that belong to no particular student.
PLACEHOLDER_SHEET_ID = "NOT-0000000000"
# The tables to purge, mapped to their record id column.
RECORD_IDS = {
    "student_changes": "change_id",
    **dict.fromkeys(("students", "grades", "education_docs"), ID_COLUMN),
    **dict.fromkeys(EXPORTS, "row_no"),
}


class IncompletePurgeError(OSError):
    """Raised when the tables are purged but earlier versions written by other runs remain in storage."""

    def __init__(self, folders: Sequence[Location]):
        super().__init__(
            f"remove these folders and purge again: {', '.join(folder.uri for folder in folders)}"
        )
        self.folders = folders


@dataclass(frozen=True)
class RawStore:
    """Stored copies of the six raw tables that contain PII, and the log of records purged from them."""

    folder: Location

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.folder / name)

    @property
    def removal_log(self) -> ParquetTable:
        return self.table("removal_log")

    def copy_from(self, data_dir: str) -> None:
        """Copy each table from ``data_dir`` unless it is already stored."""
        for name in RECORD_IDS:
            self.table(name).replace(
                read_raw(self.folder.spark, data_dir, name), Batch("first-copy")
            )

    def purge(self) -> DataFrame:
        """Purge deleted students and return this purge's partition of the removal log.

        The log is written first, since deleting the students also removes their foreign keys. An interrupted purge
        resumes from its log when rerun. Earlier table versions are deleted if this process wrote them; any others
        are listed in ``IncompletePurgeError`` for the storage owner to remove.
        """
        purge_number = len((self.folder / "finished_purges").names())
        batch_id = Batch("purge", purge_number)
        partition = f"purge-{purge_number}"
        if not self.removal_log.holds(batch_id):
            self.removal_log.replace_parts(
                self._removals(), F.lit(partition), [partition], batch_id
            )
        removals = self.removal_log.read([partition])

        for name, id_col in RECORD_IDS.items():
            table = self.table(name)
            ids_to_delete = removals.where(F.col("source") == name).select("record")
            join_condition = as_text(id_col) == F.col("record")
            if not ids_to_delete.isEmpty():
                table.replace(
                    table.read().join(ids_to_delete, join_condition, "left_anti"),
                    batch_id,
                )
                if (
                    not table.read()
                    .join(ids_to_delete, join_condition, "left_semi")
                    .isEmpty()
                ):
                    raise RuntimeError(
                        f"{name} still holds records that the purge has logged as removed"
                    )
        if stale_folders := [
            folder
            for name in RECORD_IDS
            for folder in self.table(name).discard_superseded()
        ]:
            raise IncompletePurgeError(stale_folders)
        (self.folder / "finished_purges").create_json(
            f"{purge_number:010d}.json", {"n_removed": removals.count()}
        )
        return removals

    def _removals(self) -> DataFrame:
        """Return the ``source`` table, ``record`` id and associated deleted student of each record to remove."""
        changes, students, grades, education, *exports = (
            self.table(name).read() for name in RECORD_IDS
        )
        latest = latest_by_key(
            get_valid_changes(changes).select(STUDENT_ID, "op", *CHANGE_ORDER),
            [STUDENT_ID],
            CHANGE_ORDER,
        )
        deleted = materialize(
            latest.where(is_delete()).select(
                STUDENT_ID, F.col("change_id").alias("deletion")
            )
        )
        documents = students.select(
            ID_COLUMN,
            STUDENT_ID,
            "id_notas",
            "id_formacao",
            person_number("cpf").alias("person_no"),
        )
        documents = materialize(
            lookup(documents, deleted, [STUDENT_ID], spread_by=[ID_COLUMN])
        )

        def find_orphans(
            df: DataFrame, id_col: str, join_key: Column, foreign_key_col: str
        ) -> DataFrame:
            """Return the records referenced only by deleted students."""
            students_by_key = documents.where(F.col(foreign_key_col) != "").groupBy(
                F.col(foreign_key_col).alias("link")
            )
            owners = students_by_key.agg(
                F.min(STUDENT_ID).alias(STUDENT_ID),
                F.every(F.isnotnull("deletion")).alias("abandoned"),
            )
            keyed_df = df.select(id_col, join_key.alias("link"))
            return lookup(
                keyed_df, owners.where("abandoned"), ["link"], spread_by=[id_col]
            ).where("abandoned")

        flagged_changes = lookup(
            changes.select("change_id", STUDENT_ID),
            deleted,
            [STUDENT_ID],
            spread_by=["change_id"],
        )
        removal_dfs = [
            flagged_changes.where("change_id <> deletion").distinct(),
            documents.where("deletion is not null"),
            find_orphans(
                grades.where(F.col("id_notas") != PLACEHOLDER_SHEET_ID),
                ID_COLUMN,
                F.col("id_notas"),
                "id_notas",
            ),
            find_orphans(
                parse_education(education, [HISTORY_ID]),
                ID_COLUMN,
                string_field(HISTORY_ID),
                "id_formacao",
            ),
            *(
                find_orphans(export, "row_no", person_number("cpf2"), "person_no")
                for export in exports
            ),
        ]
        return union_by_name(
            *(
                df.select(
                    F.lit(name).alias("source"),
                    as_text(id_col).alias("record"),
                    STUDENT_ID,
                )
                for df, (name, id_col) in zip(removal_dfs, RECORD_IDS.items())
            )
        )


def purge_deleted_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted students from stored copies of the collections, change feed and exports, and log each removal."""
    store = RawStore(new_scratch_location(spark, "raw-store"))
    store.copy_from(data_dir)
    return store.purge()
