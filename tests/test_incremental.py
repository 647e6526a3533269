"""Merges must be idempotent and independent of batch boundaries and batch order."""

import datetime as dt
from peneira.plans.incremental import sql
from peneira.plans.incremental.applications import merge_export
from peneira.plans.incremental.history import StatusHistory
from peneira.plans.incremental.recovery import replay_quarantine
from peneira.plans.loads.runner import Load
from peneira.records.collections import GRADES
from peneira.schemas import EDUCATION_RELATIONAL
from peneira.session import temporary_settings
from peneira.sinks.destination import Destination
from peneira.sinks.indexed_table import FILE_BYTES_SETTING
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.raw_tables import read_exports
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_raw_df,
    stop_once,
    track_reads,
)


def test_late_change_rewrites_only_the_affected_history_file(
    spark, folder, monkeypatch
):
    def make_change(change_id, student_id, day, status):
        changed_at = dt.datetime(2024, 1, day)
        return dict(
            change_id=change_id,
            id_estudante=student_id,
            op="update",
            changed_at=changed_at,
            status_no_bootcamp=status,
        )

    history = StatusHistory(folder)
    changes_df = create_raw_df(
        spark, "student_changes", [make_change(n, f"S{n}", 9, "new") for n in range(50)]
    )
    with temporary_settings(spark, {FILE_BYTES_SETTING: "300"}):
        history.merge(changes_df.coalesce(1), Batch("a"))
    initial_folders = set(history.periods.current_folders())
    parts_read = track_reads(monkeypatch)
    history.merge(
        create_raw_df(spark, "student_changes", [make_change(50, "S7", 2, "old")]),
        Batch("b"),
    )
    # Two change log files are read: the one with the student's first change and the new one with only the late change.
    assert [
        len(parts_read[(folder / name).uri]) for name in ("changes", "periods")
    ] == [2, 1]
    assert (
        len(initial_folders) > 4
        and len(initial_folders - set(history.periods.current_folders())) == 1
    )
    periods_df = history.periods.read().selectExpr(
        "id_estudante", "period_no", "status_no_bootcamp", "day(valid_to)"
    )
    assert_rows(
        periods_df,
        [
            ("S7", 1, "old", 9),
            *((f"S{n}", 1 + (n == 7), "new", None) for n in range(50)),
        ],
    )


def test_export_merge_is_idempotent_and_preserves_column_missing_from_source(
    spark, odd_dir, folder
):
    destination = Destination.under(folder)
    exports = dict(zip("ab", read_exports(spark, odd_dir)))
    for batch_no, origin in enumerate("bab"):
        merge_export(
            exports[origin], origin, destination, Batch("test", batch_no), 2024
        )
    assert_matches_sql(destination.target.read(), sql.CURRENT_APPLICATIONS, odd_dir)
    assert {"no person number", "no day"} <= {
        row.reason for row in destination.quarantine.read().collect()
    }


def test_quarantine_replay_adds_grades_exactly_once_after_crash(
    spark, folder, monkeypatch
):
    grades = ("1", "7,5", "7,5", "faltou")
    raw_df = create_raw_df(
        spark, "grades", [{"id_notas": "N1", "nota": grade} for grade in grades]
    )
    destination = Destination.under(folder)
    Load("grades", GRADES.schema, lambda: raw_df, GRADES.check).replace(destination)

    with stop_once(monkeypatch, ParquetTable, "replace"):
        replay_quarantine(destination)
    assert [replay_quarantine(destination).count() for _ in range(2)] == [3, 1]
    assert_rows(
        destination.target.read().select("IdNotas", "nota"),
        [("N1", 1.0), ("N1", 7.5), ("N1", 7.5)],
    )
    assert "faltou" in destination.quarantine.read().first().record
