import datetime as dt
import itertools
import random
from types import SimpleNamespace

import pytest

from peneira import workspace
from peneira.session import temporary_settings
from peneira.sinks.connector_table import ConnectorTable
from peneira.sinks.csv_files import Publication, read_written_csv, upload_csv, write_csv
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.storage import Location
from tests.support import assert_rows, create_df, create_derby_database, stop_once


def _create_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('lost')) as id"
    )


def test_replace_and_append_are_atomic(spark, folder):
    table = ParquetTable(folder)
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(_create_failing_df(spark))
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(0))
    assert_rows(table.read(), [])
    assert_rows(snapshot_df, [(0,), (1,)])


def test_batch_append_is_idempotent_and_allows_new_columns(spark, folder):
    table = ParquetTable(folder)
    for batch_id in (Batch("a", 0), Batch("a", 1), Batch("a", 0), Batch("a", 1)):
        table.append(spark.range(1), batch_id)
    table.append(spark.range(1).selectExpr("id", "'x' as extra"), Batch("b", 0))
    assert_rows(table.read(), [(0, None), (0, None), (0, "x")])
    with pytest.raises(TypeError):
        table.append(create_df(spark, "id string", [("0",)]))


def test_replace_parts_leaves_other_partitions_unchanged(spark, folder):
    table = ParquetTable(folder)
    table.replace_parts(
        create_df(spark, "day string, n int", [("a", 1), ("b", 2), ("c", 3)]),
        "day",
        "abc",
    )
    table.replace_parts(create_df(spark, "day string, n int", [("b", 4)]), "day", "bc")
    assert_rows(table.read(), [("a", 1), ("b", 4)])


@pytest.mark.parametrize("write", [write_csv, upload_csv])
def test_csv_round_trip_preserves_values(spark, folder, write):
    rng = random.Random(1)
    tokens = [
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "é",
        "🙂",
        "\xa0",
        "\ufeff",
        "null",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(4))) or None for _ in range(9_000)
    ]
    rows = itertools.batched(texts, 3)
    input_df = create_df(
        spark,
        "a string, b string, c string",
        [*rows, ("a", "b", "c"), ("x" * 100_000, None, None)],
    )
    write(input_df, folder / "csv")
    assert_rows(read_written_csv(folder / "csv", input_df.schema), input_df.collect())


@pytest.mark.parametrize("write", [write_csv, upload_csv])
def test_csv_date_and_timestamp_formats(spark, folder, tmp_path, write):
    row = (dt.date(1700, 1, 2), dt.datetime(2024, 3, 5, 14, 30), None)
    write(
        create_df(spark, "day date, at timestamp_ntz, nothing string", [row]),
        folder / "csv",
    )
    [csv_path] = (tmp_path / "csv").glob("*.csv")
    assert csv_path.read_text() == "day,at,nothing\n1700-01-02,2024-03-05 14:30:00,\n"


def test_publish_is_atomic_without_moving_files(spark, folder, monkeypatch):
    publication = Publication(folder)
    schema = spark.range(1).schema
    monkeypatch.delattr(Location, "move_to")
    publication.publish_csv(spark.range(5))
    publication.publish_csv(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        publication.publish_csv(_create_failing_df(spark))
    with stop_once(monkeypatch, Location, "create"):
        publication.publish_csv(spark.range(9))
    assert_rows(snapshot_df := read_written_csv(publication.current, schema), [(0,)])

    with stop_once(monkeypatch, Location, "discard"):
        publication.publish_csv(spark.range(2))
    assert_rows(read_written_csv(publication.current, schema), [(0,), (1,)])
    assert_rows(snapshot_df, [(0,)])


def test_publication_deletes_own_stale_versions_and_lists_those_of_other_writers(
    spark, folder, tmp_path
):
    (tmp_path / "editions" / "0000000001-unfinished").mkdir(parents=True)
    publication = Publication(folder)
    for n_rows in range(4):
        publication.publish_csv(spark.range(n_rows))
    assert [name[:10] for name in (folder / "editions").names()] == [
        "0000000001",
        "0000000003",
        "0000000004",
    ]
    assert publication.stale_editions() == [
        folder / "editions" / "0000000001-unfinished"
    ]


def test_connector_table_supports_replace_and_rejects_file_targets(spark):
    table = ConnectorTable(
        spark, "jdbc", {"url": create_derby_database(spark), "dbtable": "numbers"}
    )
    table.replace(spark.range(5))
    table.replace(spark.range(1))
    assert_rows(table.read(), [(0,)])
    with pytest.raises(ValueError, match="not safe"):
        ConnectorTable(spark, "parquet", {"path": "anywhere"})


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(
            spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}
        ):
            materialized_df = workspace.materialize(spark.range(2))
    assert_rows(materialized_df, [(0,), (1,)])
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(cluster_session)


def test_local_session_sets_default_shared_folder_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert [
        workspace.get_shared_folder(local_session),
        workspace.get_shared_folder(local_session),
    ] == checkpoint_dirs[1:] * 2
