import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from peneira.operators.skew import HOT_KEY_SETTING
from peneira.session import build_session, temporary_settings
from peneira.sources.raw_tables import RAW_SCHEMAS
from peneira.storage import Location
from tests.odd_rows import write_edge_case_tables
from tests.small_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Data folder with the small tables plus the hand-written edge cases from ``odd_rows``."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in RAW_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths by disabling auto broadcast joins and minimizing the hot key threshold."""
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "1"}
    ):
        yield


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a job against a data folder containing only the given rows."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))
