"""The output locations of a job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import AppendTarget, OverwriteTarget
from peneira.storage import Location
from peneira.workspace import new_scratch_location


@dataclass(frozen=True)
class Destination:
    """A job's target for valid rows, quarantine table for rejected rows, and staging location."""

    target: ParquetTable | OverwriteTarget | AppendTarget
    quarantine: ParquetTable
    staging: Location

    @classmethod
    def under(
        cls, folder: Location, target: OverwriteTarget | AppendTarget | None = None
    ) -> Destination:
        """Create a destination with all outputs under ``folder``, except for an optional external ``target``.

        A Parquet target stages within its own folder, so it can commit the staged files without copying them.
        """
        quarantine = ParquetTable(folder / "quarantine")
        if target is not None:
            return cls(target, quarantine, folder / "staging")
        return cls(
            ParquetTable(folder / "table"), quarantine, folder / "table" / "data"
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str) -> Destination:
        """Create a temporary destination for a trial run. It lasts until the Spark application ends."""
        return cls.under(new_scratch_location(spark, purpose))
