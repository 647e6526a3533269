"""Test the operational behavior of loads: sources, guards, quarantine and restarts. All personal data is synthetic."""

import csv
import datetime as dt
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from peneira.plans.loads import sql
from peneira.plans.loads.catch_up import DailyGrades
from peneira.plans.loads.daily import (
    RELATIONAL_JOB,
    DailyRunFailed,
    build_load,
    run_day,
)
from peneira.plans.loads.publish import MANIFEST, publish_by_state
from peneira.plans.loads.wide_table import (
    MAX_COLUMNS,
    TooManyKeysError,
    WideTable,
    documents_to_wide_table,
)
from peneira.records.sql import EDUCATION_OBJECTS
from peneira.schemas import APPLICANT_HEADERS, EDUCATION_RELATIONAL, source_name
from peneira.sinks.csv_files import Publication
from peneira.sinks.destination import Destination
from peneira.sinks.target import Batch
from peneira.sources.source import Source
from peneira.storage import Location
from tests.support import (
    SimulatedCrash,
    assert_rows,
    create_df,
    create_raw_df,
    fetch_sql_rows,
    stop_once,
)


def _write_json_source(path, *documents) -> Source:
    path.write_text(
        "\n".join(doc if isinstance(doc, str) else json.dumps(doc) for doc in documents)
    )
    return Source(str(path), "json")


def _simulate_crash(*_):
    raise SimulatedCrash("stopped on purpose")


def test_backfill_loads_each_day_exactly_once_after_crash(spark, folder, monkeypatch):
    days = [dt.date(2024, 9, day) for day in (5, 6, 7)]
    records = [
        (None, "1"),
        (dt.datetime(2020, 1, 1), "2"),
        (dt.datetime(2024, 9, 7), "3"),
    ]
    records += [
        (dt.datetime(2024, 9, 7, 23, 59, 59), "x"),
        (dt.datetime(2024, 9, 8), "4"),
    ]
    raw_df = create_raw_df(
        spark, "grades", [{"created_at": ts, "nota": grade} for ts, grade in records]
    )
    grades = DailyGrades(folder)

    grades.catch_up(raw_df, days[0], days[0])
    initial_folders = grades.table.current_folders()
    with stop_once(
        monkeypatch,
        Location,
        "create_json",
        when=lambda location, *_: "finished_days" in location.uri,
    ):
        grades.catch_up(raw_df, days[0], days[2])
    assert_rows(
        grades.catch_up(raw_df, days[1], days[2]),
        [(days[1], 0, 0, 0, 2), (days[2], 2, 1, 1, 3)],
    )
    assert_rows(
        grades.table.read().select("run_day", "nota"),
        [(days[0], 1.0), (days[0], 2.0), (days[2], 3.0)],
    )
    assert_rows(grades.quarantine.read().select("run_day"), [(days[2],)])
    assert set(initial_folders) < set(grades.table.current_folders())


def test_republishing_leaves_no_stale_state_partitions(spark, folder, tmp_path):
    schema = "uf string, dataInscricao date"
    publication = Publication(folder)
    publish_by_state(create_df(spark, schema, [("rj", None)]), publication)
    manifest_df = publish_by_state(
        create_df(spark, schema, [("sp", dt.date(2024, 1, 2)), ("S P", None)]),
        publication,
    )
    assert_rows(
        manifest_df, [("SP", 1, "2024-01-02", "2024-01-02"), ("unknown", 1, None, None)]
    )
    assert publication.current.names() == ["state=SP", "state=unknown"]
    assert len((publication.current / MANIFEST).read_json()) == 2


def test_wide_table_schema_evolves_without_dropping_keys(spark, folder):
    table = WideTable(Destination.under(folder))
    batches = [
        [("1", '{"curso": "a", "source_id": 7}'), ("2", "[]")],
        [
            ("3", '{"Curso": [1], "a.b": null}'),
            ("4", '{"Curso": "b", "a.b": true, "rare": "x"}'),
        ],
    ]
    for batch_no in (0, 1, 1):
        table.append(
            create_raw_df(spark, "education_docs", batches[batch_no]),
            Batch("test", batch_no),
        )
    wide_df = table.destination.target.read()
    assert wide_df.columns == [
        "source_id",
        "curso",
        "source_id_2",
        "Curso_2",
        "a_b",
        "rare",
    ]
    expected = [
        ("1", "a", "7", None, None, None),
        ("3", None, None, "[1]", None, None),
        ("4", None, None, "b", "true", "x"),
    ]
    assert_rows(wide_df, expected)
    assert_rows(table.destination.quarantine.read().select("source_id"), [("2",)])


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_every_key_gets_a_column_regardless_of_batch_order(spark, folder, order):
    table = WideTable(Destination.under(folder))
    key_ranges = (range(700), range(500, 1_200))
    for batch_no, doc_index in enumerate(order):
        document = json.dumps({f"key{n}": n for n in key_ranges[doc_index]})
        table.append(
            create_raw_df(spark, "education_docs", [(str(doc_index), document)]),
            Batch("test", batch_no),
        )
    for row in table.destination.target.read().collect():
        expected = {
            f"key{n}": str(n) if n in key_ranges[int(row.source_id)] else None
            for n in range(1_200)
        }
        assert row.asDict() == {"source_id": row.source_id, **expected}


def test_exceeding_column_limit_fails_before_writing(spark, folder):
    table = WideTable(Destination.under(folder))
    document = json.dumps(dict.fromkeys(range(MAX_COLUMNS)))
    with pytest.raises(TooManyKeysError):
        table.append(
            create_raw_df(spark, "education_docs", [("1", document), ("2", "[]")]),
            Batch("test"),
        )
    assert folder.names() == []


def test_wide_table_preserves_all_document_values(spark, odd_dir):
    wide_df = documents_to_wide_table(spark, odd_dir)
    columns_by_key = {
        field.metadata["document_key"]: field.name for field in wide_df.schema[1:]
    }
    rows_by_id = {row.source_id: row for row in wide_df.collect()}
    documents = {
        document_id: json.loads(text)
        for document_id, text in fetch_sql_rows(EDUCATION_OBJECTS, odd_dir)
    }
    assert rows_by_id.keys() == documents.keys()
    assert columns_by_key.keys() == set().union(*documents.values())
    for document_id, document in documents.items():
        for key, column in columns_by_key.items():
            value, text = document.get(key), rows_by_id[document_id][column]
            assert value == (
                text if value is None or isinstance(value, str) else json.loads(text)
            )
