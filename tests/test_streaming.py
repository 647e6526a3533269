"""Crash each stream between its writes and the checkpoint commit; the result must match an uninterrupted run."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from peneira.session import temporary_settings
from peneira.sinks.destination import Destination
from peneira.sinks.indexed_table import FILE_BYTES_SETTING
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.raw_tables import RAW_SCHEMAS, read_raw
from peneira.sources.source import Source
from peneira.streaming import sql
from peneira.streaming.loads import start_applicant_file_stream, start_education_stream
from peneira.streaming.matching import MatchedGrades
from peneira.streaming.monitors import (
    start_grade_quality_stream,
    start_headcount_stream,
)
from peneira.streaming.runner import read_stream, replay_as_stream, start
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    track_reads,
)


@pytest.fixture
def run_with_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    """Process every other row, add the rest, crash right after a commit to ``last_table``, then restart the query."""

    def stage_inputs(table_names, offset):
        for name in table_names:
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                pq.read_table(f"{odd_dir}/{name}.parquet")[offset::2],
                tmp_path / name / f"{offset}.parquet",
            )
        return [
            read_stream(spark, Source(str(tmp_path / name), schema=RAW_SCHEMAS[name]))
            for name in table_names
        ]

    def run(start_query, table_names, last_table):
        original_commit = ParquetTable._commit

        def commit_and_crash(table, *args):
            original_commit(table, *args)
            if table.location.uri.endswith(last_table):
                raise SimulatedCrash("stopped on purpose")

        start_query(*stage_inputs(table_names, 1)).awaitTermination()
        streams = stage_inputs(table_names, 0)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(ParquetTable, "_commit", commit_and_crash)
            start_query(*streams).awaitTermination()
        start_query(*streams).awaitTermination()

    return run


def test_applicant_file_stream_recovers_from_crash(odd_dir, folder, run_with_a_stop):
    destination = Destination.under(folder)

    def start_query(files_df):
        return start_applicant_file_stream(
            files_df, destination, folder / "checkpoint", current_year=2024
        )

    run_with_a_stop(start_query, ["applicant_files"], "table")
    assert_matches_sql(destination.target.read(), sql.STREAMED_APPLICANTS, odd_dir)
    assert destination.quarantine.read().where("record like '%surplus%'").count() == 1


def test_education_stream_recovers_from_crash(spark, odd_dir, folder, run_with_a_stop):
    destination = Destination.under(folder)
    start_query = partial(
        start_education_stream,
        destination=destination,
        checkpoint=folder / "checkpoint",
    )
    run_with_a_stop(start_query, ["education_docs"], "table")
    assert_matches_sql(destination.target.read(), sql.STREAMED_EDUCATION, odd_dir)
    stored_ids_df = (
        destination.target.read()
        .select("source_id")
        .union(destination.quarantine.read().select("source_id"))
    )
    assert_rows(
        stored_ids_df,
        read_raw(spark, odd_dir, "education_docs").select("_id").collect(),
    )


def test_grade_quality_stream_recovers_from_crash(odd_dir, folder, run_with_a_stop):
    metrics_table = ParquetTable(folder / "figures")
    start_query = partial(
        start_grade_quality_stream,
        figures=metrics_table,
        checkpoint=folder / "checkpoint",
    )
    run_with_a_stop(start_query, ["grades"], "figures")
    assert_matches_sql(metrics_table.read(), sql.DAILY_GRADE_QUALITY, odd_dir)


def test_headcount_stream_recovers_from_crash(odd_dir, folder, run_with_a_stop):
    metrics_table = ParquetTable(folder / "figures")

    def start_query(changes_df):
        return start_headcount_stream(
            changes_df, Destination.under(folder), metrics_table, folder / "checkpoint"
        )

    run_with_a_stop(start_query, ["student_changes"], "table")
    assert_matches_sql(metrics_table.read(), sql.HEADCOUNT, odd_dir)


def test_headcount_stream_recovers_when_student_table_splits_into_many_files(
    spark, odd_dir, folder, run_with_a_stop
):
    metrics_table = ParquetTable(folder / "figures")
    destination = Destination.under(folder)

    def start_query(changes_df):
        with temporary_settings(
            spark, {FILE_BYTES_SETTING: "1000"} if destination.target.exists() else {}
        ):
            query = start_headcount_stream(
                changes_df, destination, metrics_table, folder / "checkpoint"
            )
            query.awaitTermination()
        return query

    run_with_a_stop(start_query, ["student_changes"], "table")
    assert len(destination.target.part_names()) > 8
    assert_matches_sql(metrics_table.read(), sql.HEADCOUNT, odd_dir)


def test_matched_grades_stream_recovers_from_crash(
    spark, odd_dir, folder, run_with_a_stop
):
    matched = MatchedGrades(folder)
    run_with_a_stop(matched.start, ["grades", "students"], "owners")
    assert_matches_sql(matched.read(), sql.MATCHED_GRADES, odd_dir)
    assert (
        matched.read().count() + matched.quarantine.read().count()
        == read_raw(spark, odd_dir, "grades").count()
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, folder, n_files):
    batches = []
    spark.range(0, 100, 1, n_files).write.parquet((folder / "table").uri)
    stream_df = replay_as_stream(
        spark, Source((folder / "table").uri, schema="id bigint"), n_batches=3
    )
    start(
        stream_df,
        lambda batch_df, _: batches.append(collect_rows(batch_df)),
        folder / "state",
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(i,) for i in range(100)]


def test_micro_batch_without_students_reads_one_file_per_table_and_rewrites_none(
    spark, medium_dir, folder, tmp_path, monkeypatch
):
    matched = MatchedGrades(folder)
    table_names = ("grades", "students")
    grades, students = (
        pq.read_table(f"{medium_dir}/{name}.parquet") for name in table_names
    )
    for name, rows in zip(table_names, (grades[1:], students)):
        (tmp_path / name).mkdir()
        pq.write_table(rows, tmp_path / name / "first.parquet")
    streams = [
        read_stream(spark, Source(str(tmp_path / name), schema=RAW_SCHEMAS[name]))
        for name in table_names
    ]
    with temporary_settings(spark, {FILE_BYTES_SETTING: "15000"}):
        matched.start(*streams).awaitTermination()

    state_tables = [ParquetTable(folder / name) for name in ("matches", "owners")]
    parts_before = [set(table.part_names()) for table in state_tables]
    parts_read = track_reads(monkeypatch)
    pq.write_table(grades[:1], tmp_path / "grades" / "second.parquet")
    with temporary_settings(spark, {FILE_BYTES_SETTING: "15000"}):
        matched.start(*streams).awaitTermination()
    assert [len(parts_read[table.location.uri]) for table in state_tables] == [1, 1]
    assert all(
        len(parts) > 1 and parts <= set(table.part_names())
        for parts, table in zip(parts_before, state_tables)
    )
    assert_matches_sql(matched.read(), sql.MATCHED_GRADES, medium_dir)


def test_single_change_recounts_only_affected_student_file(
    spark, medium_dir, folder, tmp_path, monkeypatch
):
    changes = pq.read_table(f"{medium_dir}/student_changes.parquet")
    metrics_table = ParquetTable(folder / "figures")
    (tmp_path / "feed").mkdir()
    change_feed_df = read_stream(
        spark, Source(str(tmp_path / "feed"), schema=RAW_SCHEMAS["student_changes"])
    )
    for i, rows in enumerate((changes[:-1], changes[-1:])):
        parts_read = track_reads(monkeypatch)
        pq.write_table(rows, tmp_path / "feed" / f"{i}.parquet")
        parts_before = set(ParquetTable(folder / "table").part_names())
        with temporary_settings(
            spark, {} if parts_before else {FILE_BYTES_SETTING: "8000"}
        ):
            start_headcount_stream(
                change_feed_df,
                Destination.under(folder),
                metrics_table,
                folder / "checkpoint",
            ).awaitTermination()
    assert (
        len(parts_before) > 4
        and len(parts_read[(folder / "table").uri] & parts_before) <= 1
    )
    assert_matches_sql(metrics_table.read(), sql.HEADCOUNT, medium_dir)
