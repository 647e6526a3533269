"""Tests for publishing to an object store without rename support: uploads, consolidated folders and dossiers."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from peneira.cli import main
from peneira.plans.loads import dossiers
from peneira.sinks import objects
from peneira.sinks.csv_files import Publication, read_written_csv, upload_csv
from tests import dying_upload
from tests.small_tables import rows
from tests.support import assert_rows, create_df, create_raw_df


def test_upload_does_not_use_rename_based_dataframe_writer(
    spark, folder, tmp_path, monkeypatch
):
    df = create_df(
        spark,
        "text string, state string",
        [("a", "x y/*+"), (None, None), ("", "SP"), ("b", "SP")],
    )
    monkeypatch.setattr(type(df), "write", None)
    upload_csv(df.repartition(2), folder, partition_by=["state"])
    assert_rows(
        read_written_csv(folder, df.schema),
        [("a", "x y/*+"), (None, None), (None, "SP"), ("b", "SP")],
    )
    file_sizes = {
        str(path.relative_to(tmp_path)): path.stat().st_size
        for path in tmp_path.rglob("*.csv")
    }
    assert file_sizes == (folder / objects.MANIFEST).read_json()["objects"]


@pytest.mark.parametrize("finish_late", [False, True])
def test_uncommitted_task_attempts_do_not_duplicate_records(
    spark, folder, tmp_path, monkeypatch, finish_late
):
    df = spark.range(0, 90, 1, 3)
    original_collect = type(df).collect

    def collect_twice(reports_df: DataFrame):
        original_collect(reports_df)
        return original_collect(reports_df)

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", collect_twice)
        if finish_late:
            patch.setattr(objects._Upload, "remove_all_but", lambda *_: None)
        (tmp_path / "not ours.csv").write_text("id\n7\n")
        upload_csv(df, folder)
    assert len(list(tmp_path.glob("*.csv"))) == (7 if finish_late else 4)
    assert_rows(read_written_csv(folder, df.schema), zip(range(90)))


def test_worker_crashes_during_upload_do_not_lose_or_duplicate_records(
    spark, folder, tmp_path
):
    command = [sys.executable, "-m", dying_upload.__name__, folder.uri]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert len(list(tmp_path.rglob("*.csv"))) == 2 * dying_upload.N_TASKS
    published_df = read_written_csv(Publication(folder).current, spark.range(0).schema)
    assert_rows(published_df, zip(range(dying_upload.N_ROWS)))


def test_dossiers_are_split_into_parts_and_include_shared_grades_for_each_student(
    spark, folder, as_if_large
):
    students = rows(
        "_id id_estudante id_formacao id_notas id_bootcamp",
        *[
            ("1", "S1", None, "old", None),
            ("2", "S1", "F1", "N1", "B1"),
            ("3", "S2", None, "N1", "B9"),
        ],
        ("4", "S3", None, None, None),
    )
    grades = rows(
        "_id id_notas nota",
        *((f"g{n}", "N1", str(n) if n else None) for n in range(5)),
        ("g9", None, "1"),
    )
    grades[1] |= {"data_inscricao": "1700-01-02T03:04:05", "observacoes": 'a\r\n"b" 🙂'}
    education = rows(
        "_id doc_json",
        ("z", '{"IdFormacao": "F1", "curso": "ti"}'),
        ("y", '{"IdFormacao": "F2"}'),
    )
    tables = (
        students,
        rows("_id id_bootcamp bootcamp_nome", ("1", "B1", "Dados")),
        education,
        grades,
    )
    source_dfs = [
        create_raw_df(spark, *table) for table in zip(dossiers.SOURCES, tables)
    ]
    target = Publication(folder)
    assert dossiers.export_dossiers(
        *source_dfs, target, part_size=3
    ) == dossiers.ExportReport(3, 5, 1, 1)

    columns = [
        "IdEstudante",
        "part_no",
        "n_parts",
        "bootcampNome",
        "education.curso",
        "grades.nota",
    ]
    expected = [
        ("S1", 1, 2, "Dados", ["Ti"], [None, 1.0]),
        ("S1", 2, 2, "Dados", [], [2.0, 3.0, 4.0]),
        ("S2", 1, 2, None, [], [None, 1.0, 2.0]),
        ("S2", 2, 2, None, [], [3.0, 4.0]),
        ("S3", 1, 1, None, [], []),
    ]
    assert_rows(dossiers.read_dossiers(target).select(columns), expected)
    lines = b"".join(
        path.read_bytes() for path in Path(target.current.uri).glob("*.jsonl")
    ).splitlines()
    [grade, _] = (
        grade
        for line in lines
        for grade in json.loads(line)["grades"]
        if grade["_id"] == "g1"
    )
    assert (grade["dataInscricao"], grade["observacoes"]) == (
        "1700-01-02T03:04:05.000Z",
        grades[1]["observacoes"],
    )
