"""A grade table with daily appends and small-file compaction, sorted by grade sheet."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.operators.skew import lookup
from peneira.records.collections import GRADES, with_created_at
from peneira.sinks.destination import Destination
from peneira.sinks.indexed_table import FILE_COLUMN, IndexedTable
from peneira.sinks.staging import stage_validated_rows
from peneira.sinks.target import Batch
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize, new_scratch_location

log = logging.getLogger(__name__)

ROWS_PER_FILE = 50_000
SHEET_ORDER = ("IdNotas", "source_id")


@dataclass(frozen=True)
class GradeArchive:
    """Archive of all loaded grades, each with its document's ID (``source_id``) and creation date (``stored_on``)."""

    destination: Destination

    @property
    def files(self) -> IndexedTable:
        return IndexedTable(self.destination.target, SHEET_ORDER)

    def add(self, documents: DataFrame, batch: Batch) -> None:
        """Idempotently append a batch of new documents, partitioned by day. Existing files are not modified."""
        validated = GRADES.check(
            with_created_at(documents), keep=[ID_COLUMN, "created_at"]
        )
        staged = stage_validated_rows(
            new_scratch_location(documents.sparkSession, "grades"), lambda: validated
        )
        self.destination.quarantine.append(staged.rejected, batch)
        table = self.destination.target
        select_exprs = (f"{ID_COLUMN} as source_id", *GRADES.schema.names)
        grades = staged.accepted.read().selectExpr(
            *select_exprs, "date(created_at) as stored_on"
        )
        table.replace_parts(
            grades,
            F.concat_ws("-", F.lit(f"write-{table.version() + 1}"), "stored_on"),
            [],
            batch,
        )

    def compact(self, max_rows: int = ROWS_PER_FILE) -> list[str]:
        """Compact the table with ``IndexedTable.compact`` and return the files that are no longer referenced."""
        obsolete_files = self.files.compact(max_rows)
        log.info(
            "%d files of %s are no longer in use",
            len(obsolete_files),
            self.destination.target.location.uri,
        )
        return obsolete_files

    def sheet(self, sheet_id: str | None) -> DataFrame:
        """Return one sheet's grades, scanning only uncompacted files and files whose key range covers the sheet."""
        return self.files.find(sheet_id)


def compact_grade_table(
    spark: SparkSession, data_dir: str, max_rows: int = ROWS_PER_FILE
) -> DataFrame:
    """Write grades by day, compact them into files sorted by sheet, and return each grade with its file statistics."""
    archive = GradeArchive(Destination.in_scratch(spark, "grade-archive"))
    archive.add(read_raw(spark, data_dir, "grades", spread=True), Batch("backfill"))
    archive.compact(max_rows)
    column_aliases = {
        "number": "file_no",
        "n_rows": "file_rows",
        "least": "first_sheet",
        "greatest": "last_sheet",
    }
    file_index = materialize(archive.files.index().withColumnsRenamed(column_aliases))
    grades = lookup(
        archive.files.read(archive.files.entries()),
        file_index,
        [FILE_COLUMN],
        spread_by=["source_id"],
    )
    return grades.select("source_id", *GRADES.schema.names, *column_aliases.values())
