"""Protocols and shared types for the targets that jobs write to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peneira.storage import Location


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically for each ``writer``."""

    writer: str
    number: int = 0


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet folders with a known schema. Return an empty DataFrame if ``folders`` is empty."""
    if not folders:
        return (
            spark.range(0)
            .select(F.lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class MaterializedRows:
    """Rows fully written to a Parquet folder, so they do not need to be recomputed or recounted."""

    folder: Location
    schema: StructType
    n_rows: int

    def read(self) -> DataFrame:
        return read_parquet_folders(
            self.folder.spark, [self.folder.uri] if self.n_rows else [], self.schema
        )


Rows = DataFrame | MaterializedRows


def as_data_frame(rows: Rows) -> DataFrame:
    return rows.read() if isinstance(rows, MaterializedRows) else rows


class OverwriteTarget(Protocol):
    """A target for full loads."""

    def replace(self, rows: Rows) -> None:
        """Overwrite the target with ``rows``. A failed write leaves the existing data intact."""


class AppendTarget(Protocol):
    """A target for incremental loads that preserves existing rows."""

    def read(self) -> DataFrame:
        """Read the target's current data."""

    def append(self, rows: Rows, batch: Batch | None = None) -> None:
        """Append ``rows`` atomically. Do nothing if ``batch`` has already been committed."""
