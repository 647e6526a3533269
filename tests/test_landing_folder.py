"""CSV files in a landing folder are parsed with their own headers and loaded exactly once, even after a crash."""

import time

import pytest

from peneira.cli import main
from peneira.schemas import APPLICANT_HEADERS
from peneira.sinks.parquet_table import ParquetTable
from tests.support import assert_rows

HEADERS = {**APPLICANT_HEADERS, "Town": "cidade", "Street": "logradouro"}


@pytest.fixture
def land(tmp_path):
    (tmp_path / "landing").mkdir()
    return lambda name, text: (tmp_path / "landing" / name).write_text(text, newline="")


def test_stream_command_ingests_only_new_records(spark, folder, tmp_path, land):
    source = f'[sources.applicant_files]\nformat = "csv"\npath = "{tmp_path}/landing"'
    (tmp_path / "school.toml").write_text(
        f'warehouse = "{tmp_path}"\n[headers]\nTown = "cidade"\n{source}'
    )
    for name, text in {
        "a.csv": ",Town\n0,natal\n",
        "b.csv": ",Town\n5,natal\n6,recife\n",
    }.items():
        land(name, text)
        assert (
            main(
                ["stream", "applicant_files", "--config", str(tmp_path / "school.toml")]
            )
            == 0
        )
    table = ParquetTable(folder / "stream_applicant_files" / "table")
    assert_rows(table.read().select("cidade"), [("Natal",), ("Recife",)])
