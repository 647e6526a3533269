"""Checkpointed load stages, so that a restarted job resumes after the last completed stage."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from peneira.operators.conform import IS_VALID, QUARANTINE_SCHEMA, REJECTION_REASON
from peneira.sinks.target import Rows, MaterializedRows
from peneira.storage import Location

_COMPLETION_MARKER = "finished.json"


def stage_rows(folder: Location, df: DataFrame) -> MaterializedRows:
    """Write ``df`` to a new folder and count its rows from the Parquet footers."""
    df.write.parquet(folder.uri)
    return MaterializedRows(
        folder,
        df.schema,
        folder.spark.read.schema(df.schema).parquet(folder.uri).count(),
    )


def run_once(
    stage: Location, write: Callable[[Location], dict]
) -> tuple[Location, dict]:
    """Call ``write`` with a new folder unless the stage is complete, and return the output folder and metadata.

    The metadata returned by ``write`` must include ``n_rows``. An empty stage is not marked complete, so a run
    that found its source empty reads it again on restart.
    """
    if (stage / _COMPLETION_MARKER).exists():
        metadata = (stage / _COMPLETION_MARKER).read_json()
    else:
        folder = stage.fresh("attempt")
        metadata = {**write(folder), "folder": folder.relative_to(stage)}
        if metadata["n_rows"]:
            stage.create_json(_COMPLETION_MARKER, metadata)
    return stage / metadata["folder"], metadata


@dataclass(frozen=True)
class StagedRows:
    """A materialized ``conform`` result, split into valid and rejected rows."""

    accepted: MaterializedRows
    rejections: MaterializedRows

    @property
    def rejected(self) -> Rows:
        """The rejected rows, in the quarantine schema."""
        if not self.rejections.n_rows:
            return MaterializedRows(self.rejections.folder, QUARANTINE_SCHEMA, 0)
        return self.rejections.read().select(f"{REJECTION_REASON}.*")

    @classmethod
    def at(
        cls, folder: Location, schema: StructType, n_accepted: int, n_rejected: int
    ) -> StagedRows:
        """Reference the rows in ``folder``, which were written with ``schema`` and partitioned by ``IS_VALID``."""
        data_schema = StructType(
            [
                field
                for field in schema
                if field.name not in (IS_VALID, REJECTION_REASON)
            ]
        )
        return cls(
            MaterializedRows(folder / f"{IS_VALID}=true", data_schema, n_accepted),
            MaterializedRows(
                folder / f"{IS_VALID}=false",
                StructType([schema[REJECTION_REASON]]),
                n_rejected,
            ),
        )


def stage_validated_rows(
    stage: Location, validate: Callable[[], DataFrame]
) -> StagedRows:
    """Write a ``conform`` result in a single pass, unless an earlier attempt already completed the stage."""

    def write(folder: Location) -> dict:
        validated_df = validate()
        validated_df.write.partitionBy(IS_VALID).parquet(folder.uri)
        counts = dict(
            stage.spark.read.schema(f"{IS_VALID} boolean")
            .parquet(folder.uri)
            .groupBy(IS_VALID)
            .count()
            .collect()
        )
        return {
            "schema": validated_df.schema.jsonValue(),
            "n_rows": sum(counts.values()),
            "n_fit": counts.get(True, 0),
        }

    folder, metadata = run_once(stage, write)
    return StagedRows.at(
        folder,
        StructType.fromJson(metadata["schema"]),
        metadata["n_fit"],
        metadata["n_rows"] - metadata["n_fit"],
    )
