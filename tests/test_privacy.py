"""Tests for purging and de-identification. All people and tax IDs here are synthetic."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from peneira.plans.privacy.purge import (
    PLACEHOLDER_SHEET_ID,
    RECORD_IDS,
    IncompletePurgeError,
    RawStore,
)
from peneira.plans.privacy.release import release_applications
from peneira.sinks.parquet_table import ParquetTable
from tests.support import assert_rows, create_df, create_raw_df, stop_once

CHANGES = [
    (1, "A", "insert", 1),
    (1, "A", "insert", 1),
    (2, "A", "delete", 2),
    (3, "A", "unknown", 3),
    (4, "B", "delete", 1),
    (5, "B", "delete", 1),
    (6, "returned", "update", 5),
    (7, "returned", "delete", 4),
    (8, None, "delete", 1),
]
STUDENTS = [
    ("a1", "A", "N1", "F1", "123.456.789-01"),
    ("a2", "A", "shared", "", "111.111.111-11"),
    ("b1", "B", "N1", "7", "98765432109"),
    ("b2", "B", PLACEHOLDER_SHEET_ID, None, None),
    ("c1", "returned", "shared", None, None),
    ("d1", None, None, None, "987.654.321-09"),
]
REMOVED = [
    *(
        ("student_changes", record, student)
        for record, student in (("1", "A"), ("3", "A"), ("4", "B"))
    ),
    *(("students", record, record[0].upper()) for record in ("a1", "a2", "b1", "b2")),
    ("grades", "g0", "A"),
    ("education_docs", "e0", "A"),
    ("applicants_a", "0", "A"),
    ("applicants_b", "0", "A"),
]


@pytest.fixture
def store(spark, folder):
    forms = [
        {"row_no": n, "cpf2": cpf}
        for n, cpf in enumerate(("12345678901", "11111111111", "98765432109", None))
    ]
    education_docs = [
        json.dumps({"IdFormacao": education_id}) for education_id in ("F1", "", 7, "f1")
    ]
    tables = {
        "student_changes": [
            (*change[:3], dt.datetime(2024, 1, change[3])) for change in CHANGES
        ],
        "students": [
            dict(zip(("_id", "id_estudante", "id_notas", "id_formacao", "cpf"), row))
            for row in STUDENTS
        ],
        "grades": [
            (f"g{n}", sheet_id)
            for n, sheet_id in enumerate(("N1", "shared", PLACEHOLDER_SHEET_ID, None))
        ],
        "education_docs": [
            (f"e{n}", doc_json)
            for n, doc_json in enumerate([*education_docs, '{"IdFormacao": "F1"'])
        ],
        "applicants_a": forms,
        "applicants_b": forms,
    }
    raw_store = RawStore(folder)
    for name, rows in tables.items():
        raw_store.table(name).replace(create_raw_df(spark, name, rows).coalesce(1))
    return raw_store


def test_interrupted_purge_resumes_and_removes_records_from_all_files(
    store, tmp_path, monkeypatch
):
    with stop_once(
        monkeypatch,
        ParquetTable,
        "replace",
        when=lambda table, *_: table == store.table("grades"),
    ):
        store.purge()
    assert_rows(store.purge(), REMOVED)

    def read_stored_ids(table_name):
        files = (tmp_path / table_name).rglob("*.parquet")
        return sorted(
            record_id
            for path in files
            for record_id in pq.read_table(path)[RECORD_IDS[table_name]].to_pylist()
        )

    expected = [
        [2, 5, 6, 7, 8],
        ["c1", "d1"],
        ["g1", "g2", "g3"],
        ["e1", "e2", "e3", "e4"],
        [1, 2, 3],
        [1, 2, 3],
    ]
    assert list(map(read_stored_ids, RECORD_IDS)) == expected
    assert_rows(store.purge(), [])
    assert_rows(store.removal_log.read(), REMOVED)


def test_purge_reports_and_preserves_versions_written_by_another_process(
    store, tmp_path
):
    (
        old_version_dir := tmp_path / "students" / "data" / "rows-of-an-earlier-run"
    ).mkdir()
    with pytest.raises(IncompletePurgeError, match=old_version_dir.name):
        store.purge()
    assert old_version_dir.exists()
    assert_rows(store.table("students").read().select("_id"), [("c1",), ("d1",)])


def test_release_uses_lowest_generalization_level_satisfying_k_anonymity(spark, folder):
    people = [
        *[("p1", "SP", "F", 1991)] * 2,
        ("p2", "SP", "F", 1991),
        ("p3", "SP", "F", 1992),
        ("p4", "SP", "F", 1999),
        ("p5", "RJ", "F", 1990),
        ("p6", None, "F", 1995),
        ("p7", "BA", None, None),
        ("p8", "BA", None, 2001),
        *[("p9", "SP", "M", 1991)] * 3,
    ]
    applicant_ddl = "person_no string, uf string, genero string, dataNascimento date, etapa string, etnia string, pcd string"
    outcome_ddl = (
        "statusInscricao string, mediaTesteLogico double, mediaTesteTecnico double"
    )
    rows = [
        (*person[:3], person[3] and dt.date(person[3], 6, 1), "Vídeo")
        for person in people
    ]
    release_table = ParquetTable(folder)
    report = release_applications(
        create_df(spark, f"{applicant_ddl}, {outcome_ddl}", rows),
        release_table,
        min_people=2,
    )

    assert report == {
        "level_0": 3,
        "level_1": 2,
        "level_2": 2,
        "level_3": 2,
        "withheld": 3,
    }
    groups = [
        (0, "SP", "F", 1991),
        (1, "SP", "F", 1990),
        (2, None, "F", 1990),
        (3, None, None, None),
    ]
    expected = [
        (*group[:3], None, None, group[3], "Vídeo", None, None, None)
        for group in [groups[0], *groups * 2]
    ]
    assert_rows(release_table.read(), expected)
