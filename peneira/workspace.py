"""Shared scratch space, so that intermediate results survive executor loss."""

from __future__ import annotations

import io
import re
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from peneira.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peneira-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_application_folder(shared: Location) -> Location:
    return shared.temporary_child("peneira")


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return _get_application_folder(Location(spark, get_shared_folder(spark))).fresh(
        prefix
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, so they are computed only once.

    This truncates the lineage, and gives downstream steps column pruning and an accurate size for join planning.
    """
    spark = rows.sparkSession
    folder = new_scratch_location(spark, "step")
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _iter_module_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip in the shared folder, so executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, code in _iter_module_files(resources.files(__package__), __package__):
            archive.writestr(path, code)
    zip_location = Location(spark, new_scratch_location(spark, "code").uri + ".zip")
    zip_location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.qualified_uri)
