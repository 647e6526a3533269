"""Parallel text output for object stores that support create and delete, but not rename or append.

Spark's built-in writers stage task output under ``_temporary`` and rename the files of committed attempts. Here each
task attempt streams its lines directly to uniquely named objects and returns their names. Spark accepts one result
per partition, and the manifest lists exactly those objects. The manifest is written last, so readers that use it
never see duplicate records from retried or speculative tasks.

Tasks access the store through PyArrow: a mounted folder, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peneira.sinks.target import read_parquet_folders
from peneira.storage import Location
from peneira.workspace import ship_package

# The leading underscore stops readers of the folder from treating the manifest as a data file.
MANIFEST = "_objects.json"
# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Location.qualified_uri`` to a PyArrow file system and path, for use within a task."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(//[^/]*)?(.*)", uri
    ).groups("//")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}{quote(path)}"
    )


def create_object(store: fs.FileSystem, path: str) -> pa.NativeFile:
    if isinstance(store, fs.LocalFileSystem):
        store.create_dir(path.rpartition("/")[0])
    return store.open_output_stream(path, compression=None)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the subfolder and concatenated bytes for each run of consecutive lines with the same subfolder."""
    for batch in batches:
        runs = pc.run_end_encode(batch["subfolder"])
        lines = batch["line"]
        lines_by_run = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        for subfolder, chunk in zip(
            runs.values, pc.binary_join(lines_by_run, pa.scalar(b"", lines.type))
        ):
            yield subfolder.as_py(), chunk.as_buffer()


@dataclass(frozen=True)
class _Upload:
    """A single write to a folder. Its objects are identified by the unique ``token`` in their names."""

    uri: str
    token: str
    suffix: str
    header: bytes

    def new_name(self, partition_id: int) -> str:
        return (
            f"part-{partition_id:05d}-{self.token}-{uuid.uuid4().hex[:12]}{self.suffix}"
        )

    def attempt(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(self.uri)
        for subfolder, chunks in groupby(_iter_chunks(batches), itemgetter(0)):
            name = subfolder + self.new_name(TaskContext.get().partitionId())
            with create_object(store, f"{root}/{name}") as stream:
                n_bytes = stream.write(self.header) + sum(
                    stream.write(chunk) for _, chunk in chunks
                )
            yield pa.record_batch({"name": [name], "n_bytes": [n_bytes]})

    def remove_all_but(self, names: set[str]) -> None:
        """Delete the objects written so far by this upload's uncommitted task attempts."""
        store, root = open_store(self.uri)
        committed_names = {name.rpartition("/")[2] for name in names}
        for file_info in store.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=True)
        ):
            if (
                self.token in file_info.base_name
                and file_info.base_name not in committed_names
            ):
                store.delete_file(file_info.path)


def upload_lines(
    lines_df: DataFrame,
    folder: Location,
    suffix: str,
    header: str = "",
    **metadata: Any,
) -> None:
    """Write the ``line`` column as UTF-8 objects that each start with ``header``, then write the manifest.

    An optional ``subfolder`` column, with a trailing slash, partitions the output. Without it, empty input still
    produces one object. ``metadata`` is added to the manifest. The folder must not already have a manifest.
    """
    ship_package(folder.spark)
    upload = _Upload(
        folder.qualified_uri, uuid.uuid4().hex[:16], suffix, header.encode()
    )
    is_partitioned = "subfolder" in lines_df.columns
    sorted_df = (
        lines_df.sortWithinPartitions("subfolder")
        if is_partitioned
        else lines_df.withColumn("subfolder", F.lit(""))
    )
    encoded_df = sorted_df.select(
        "subfolder", F.concat("line", F.lit("\n")).cast("binary").alias("line")
    )
    objects = dict(
        sorted(
            encoded_df.mapInArrow(
                upload.attempt, "name string, n_bytes bigint"
            ).collect()
        )
    )
    if not objects and not is_partitioned:
        objects[name := upload.new_name(0)] = len(upload.header)
        (folder / name).create(upload.header)
    upload.remove_all_but(set(objects))
    (folder / MANIFEST).create(json.dumps({**metadata, "objects": objects}).encode())


def read_objects(
    folder: Location, data_format: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Read only the objects listed in the folder's manifest, failing if any is missing."""
    paths = [(folder / name).uri for name in (folder / MANIFEST).read_json()["objects"]]
    if not paths:
        return read_parquet_folders(folder.spark, [], schema)
    return folder.spark.read.load(
        paths, data_format, schema, basePath=folder.uri, **options
    )
