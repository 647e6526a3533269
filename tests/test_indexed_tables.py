import datetime as dt
import random

import pytest

from peneira.cli import main
from peneira.plans.incremental.archive import GradeArchive
from peneira.sinks import indexed_table
from peneira.sinks.destination import Destination
from peneira.sinks.indexed_table import FILE_COLUMN, IndexedTable
from peneira.sinks.target import Batch
from tests.support import assert_rows, create_raw_df


def _get_current_folders(keyed_table):
    return set(keyed_table.table.current_folders())


@pytest.fixture(
    params=[1, indexed_table.MIN_FILTERED_ROWS], ids=["filters", "ranges alone"]
)
def any_index(monkeypatch, request):
    monkeypatch.setattr(indexed_table, "MIN_FILTERED_ROWS", request.param)


def test_daily_files_are_compacted_into_verified_key_ranges(
    spark, folder, as_if_large, monkeypatch, capsys
):
    sheet_ids = [None] * 12 + ["A", "B"] + ["hot"] * 25 + ["é", "\uffff", "🙂"] * 2
    keys = [(sheet_id, f"{n * 7 % 45:02d}") for n, sheet_id in enumerate(sheet_ids)]
    sorted_keys = sorted(keys, key=lambda row: (row[0] or "", row[1]))
    timestamps = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 23)]
    documents = [
        {"id_notas": sheet_id, "_id": doc_id, "created_at": timestamps[int(doc_id) % 3]}
        for sheet_id, doc_id in sorted_keys
    ]
    archive = GradeArchive(Destination.under(folder))
    archive.add(
        create_raw_df(spark, "grades", [*documents, {"_id": "x", "nota": "faltou"}]),
        Batch("feed"),
    )
    snapshot_df = archive.files.read(archive.files.entries())
    assert (
        snapshot_df.select(FILE_COLUMN, "stored_on").distinct().count()
        == len(snapshot_df.inputFiles())
        == 3
    )

    original_write = IndexedTable._write
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="differ from the table"
    ):
        patch.setattr(
            IndexedTable,
            "_write",
            lambda table, df, _: original_write(table, df.fillna(0, "nota")),
        )
        archive.compact(10)
    assert main(["compact", (folder / "table").uri, "--max-rows", "10"]) == 0
    assert [
        line.split()[-1] for line in capsys.readouterr().out.splitlines()
    ] == sorted(snapshot_df.inputFiles())

    compacted_df = archive.files.read(archive.files.entries()).join(
        archive.files.index(), FILE_COLUMN
    )
    expected = [(n // 10 + 1, *row) for n, row in enumerate(sorted_keys)]
    assert_rows(compacted_df.select("number", "IdNotas", "source_id"), expected)
    ranges = [
        (10, None, None),
        (10, "A", "hot"),
        (10, "hot", "hot"),
        (10, "hot", "é"),
        (5, "é", "🙂"),
    ]
    assert_rows(archive.files.index().select("n_rows", "least", "greatest"), ranges)
    assert [
        len(archive.sheet(sheet_id).inputFiles())
        for sheet_id in ("0", "B", "hot", None)
    ] == [0, 1, 3, 2]
    assert archive.sheet("hot").count() == 25 and snapshot_df.count() == len(sheet_ids)
    assert archive.compact(10) == archive.compact(11) == []
