"""Helpers for starting streams with exactly-once writes and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peneira.operators.batches import BACKFILL_BATCHES
from peneira.operators.sizes import estimated_bytes, file_count
from peneira.sinks.destination import Destination
from peneira.sinks.staging import stage_validated_rows
from peneira.sinks.target import Batch
from peneira.sources.documents import from_json_lines
from peneira.sources.source import Source
from peneira.storage import Location
from peneira.workspace import new_scratch_location

# A copied table gets one file per core per batch only if it has this many bytes for each core.
_BYTES_PER_CORE = 128 << 10
# Default ``maxFilesPerTrigger`` for CSV sources. Any remaining files are deferred to the next micro-batch.
CSV_FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream a source folder as the ``path`` of each CSV file, as JSON lines, or as rows of the source's schema."""
    if Location(spark, source.path).is_file():
        raise NotADirectoryError(
            f"a stream needs a folder in which files land, but {source.path} is a file"
        )
    reader = spark.readStream.options(**source.options)
    if source.format == "csv":
        rate_limited_reader = reader.options(
            **{"maxFilesPerTrigger": CSV_FILES_PER_BATCH, **source.options}
        )
        return (
            rate_limited_reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(source.path)
            .select("path")
        )
    if source.format == "json" and source.schema is None:
        return from_json_lines(reader.text(source.path))
    return reader.format(source.format).schema(source.schema).load(source.path)


def replay_as_stream(
    spark: SparkSession, source: Source, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay a whole stored table as a stream of about ``n_batches`` equal micro-batches, for a backfill.

    Batches are sized by file count, so a table with too few files is first copied into more files.
    """
    df = source.read(spark)
    n_files = file_count(df)
    if n_files < n_batches:
        n_rows = max(df.count(), 1)
        files_per_batch = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(estimated_bytes(df) / _BYTES_PER_CORE),
        )
        rows_per_file = math.ceil(n_rows / n_batches / max(files_per_batch, 1))
        source = Source(new_scratch_location(spark, "replay").uri, schema=df.schema)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source.path)
        n_files = file_count(source.read(spark))
    rate_limit = {"maxFilesPerTrigger": str(math.ceil(n_files / n_batches))}
    return read_stream(spark, replace(source, options={**source.options, **rate_limit}))


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    checkpoint: Location,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` per micro-batch, every ``interval`` or, without one, until available input is consumed."""

    def write_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers restart with each new checkpoint, so qualify them with that checkpoint's unique query ID.
        write_batch(
            batch_df,
            Batch(
                f"stream-{(checkpoint / 'metadata').read_json()['id']}", batch_number
            ),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint.uri
    )
    return writer.foreachBatch(write_with_batch_id).trigger(**trigger).start()


def append_validated_batch(
    validated_df: DataFrame, destination: Destination, batch_id: Batch
) -> None:
    """Append a micro-batch's ``conform`` result to the target and quarantine tables, computing it only once.

    A replayed batch is recomputed, as upstream stateful operators require, but is not appended again.
    """
    staged = stage_validated_rows(
        destination.staging.fresh(f"batch-{batch_id.number}"), lambda: validated_df
    )
    destination.quarantine.append(staged.rejected, batch_id)
    destination.target.append(staged.accepted, batch_id)
