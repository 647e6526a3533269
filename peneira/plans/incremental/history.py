"""Student status history (SCD Type 2) and point-in-time lookups, which a table overwritten daily cannot support."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.operators.columns import union_by_name
from peneira.operators.grouping import latest_by_key
from peneira.operators.ordered import (
    OrderedGroups,
    as_of_join,
    next_non_null,
    previous_non_null,
    total_before,
)
from peneira.operators.sizes import estimated_bytes
from peneira.operators.skew import lookup
from peneira.records.changes import (
    CHANGE_ORDER,
    STUDENT_ID,
    is_delete,
    get_valid_changes,
)
from peneira.records.collections import get_sheet_owner_candidates
from peneira.sinks.indexed_table import IndexedTable
from peneira.sinks.keyed_table import KeyedTable
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.raw_tables import read_raw
from peneira.storage import Location
from peneira.workspace import materialize, new_scratch_location

STATUSES = ("status_no_bootcamp", "status_empregabilidade")


def status_periods(changes: DataFrame) -> DataFrame:
    """Build validity periods for each student's pair of statuses from valid, deduplicated change events."""
    state = F.struct(is_delete().alias("deleted"), *STATUSES)
    with_previous_state = OrderedGroups.of(
        changes, [STUDENT_ID], CHANGE_ORDER
    ).with_running(state_before=previous_non_null(state))
    # Every state transition closes the previous period and, unless it is a delete, opens a new one.
    transitions = with_previous_state.where(
        ~state.eqNullSafe(F.col("state_before"))
    ).with_running(
        n_earlier=total_before((~is_delete()).cast("int")),
        valid_to=next_non_null(F.col("changed_at")),
    )
    return transitions.rows.where(~is_delete()).select(
        STUDENT_ID,
        (F.col("n_earlier") + 1).cast("int").alias("period_no"),
        *STATUSES,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


@dataclass(frozen=True)
class StatusHistory:
    """Stores status validity periods and the full change log needed to recompute them."""

    folder: Location

    @property
    def periods(self) -> ParquetTable:
        return ParquetTable(self.folder / "periods")

    def merge(self, changes: DataFrame, batch: Batch) -> None:
        """Merge a batch from the change feed and recompute periods for the affected students only.

        Both tables are indexed by student. The change log is append-only, and only the period files containing
        affected students are rewritten.
        """
        if self.periods.holds(batch):
            return
        incoming = materialize(
            get_valid_changes(changes).select(
                STUDENT_ID, *CHANGE_ORDER, "op", *STATUSES
            )
        )
        change_log = KeyedTable(
            ParquetTable(self.folder / "changes"), [STUDENT_ID, *CHANGE_ORDER], ["op"]
        )
        change_log.merge_stored(incoming, batch)

        affected_ids = (
            incoming.select(STUDENT_ID).distinct().withColumn("named", F.lit(True))
        )
        candidate_changes = lookup(
            change_log.read_around(incoming),
            affected_ids,
            [STUDENT_ID],
            spread_by=["change_id"],
        )
        recomputed = status_periods(materialize(candidate_changes.where("named")))
        self.periods.create(recomputed.schema)
        indexed_table = IndexedTable(self.periods, [STUDENT_ID, "period_no"])
        existing = self.periods.read(affected_files := indexed_table.holding(incoming))
        unaffected = (
            lookup(existing, affected_ids, [STUDENT_ID], spread_by=["period_no"])
            .where("named is null")
            .drop("named")
        )
        n_bytes = estimated_bytes(existing) + estimated_bytes(incoming)
        indexed_table.replace(
            affected_files,
            indexed_table.in_ranges(union_by_name(recomputed, unaffected), n_bytes),
            batch,
        )
        for table in (change_log.files, indexed_table):
            table.tidy()


def student_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each student's bootcamp and employment status as validity periods."""
    history = StatusHistory(new_scratch_location(spark, "status-history"))
    history.merge(read_raw(spark, data_dir, "student_changes"), Batch("feed"))
    return history.periods.read()


def join_status_as_of_grade(
    grades: DataFrame, students: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each grade to its sheet's owner and that student's latest change as of the grade's creation time."""
    owners = latest_by_key(
        get_sheet_owner_candidates(students).drop("id_bootcamp"),
        ["id_notas"],
        ["claim_id"],
    ).drop("claim_id")
    grade_metadata = grades.select(
        F.col("_id").alias("source_id"), "id_notas", "created_at"
    )
    grades_with_owner = materialize(
        lookup(grade_metadata, owners, ["id_notas"], spread_by=["source_id"]).drop(
            "id_notas"
        )
    )

    status = F.when(~is_delete(), F.col("status_no_bootcamp")).alias(
        "status_no_bootcamp"
    )
    events = (
        get_valid_changes(changes).select(STUDENT_ID, *CHANGE_ORDER, status).distinct()
    )
    matched = as_of_join(
        grades_with_owner, events, STUDENT_ID, ("created_at", "source_id"), CHANGE_ORDER
    )
    return matched.select("source_id", STUDENT_ID, "change_id", "status_no_bootcamp")


def grades_with_status_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each grade with its student and their bootcamp status at the time the grade was created."""
    return join_status_as_of_grade(
        *(
            read_raw(spark, data_dir, name)
            for name in ("grades", "students", "student_changes")
        )
    )
