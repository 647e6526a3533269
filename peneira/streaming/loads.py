"""Streaming ingestion of applicant files and education documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from peneira.functions.expressions import fingerprint
from peneira.records.applicant_files import (
    DEDUP_COLUMNS,
    validate_file_records,
    parse_file_records,
)
from peneira.records.applicants import EXPORT_YEAR
from peneira.records.education import check_for_warehouse
from peneira.schemas import APPLICANT_HEADERS, APPLICANTS, EDUCATION_WAREHOUSE
from peneira.sinks.destination import Destination
from peneira.sinks.target import Batch
from peneira.sources.documents import ID_COLUMN
from peneira.sources.raw_tables import raw_source
from peneira.storage import Location
from peneira.streaming.runner import append_validated_batch, replay_as_stream, start
from peneira.workspace import new_scratch_location


def start_record_stream(
    records: DataFrame,
    destination: Destination,
    checkpoint: Location,
    interval: str | None,
    current_year: int | None,
) -> StreamingQuery:
    """Deduplicate and append a stream of ``parse_file_records`` rows. The state holds 32 bytes per distinct record."""
    destination.target.create(APPLICANTS)
    fingerprinted_df = records.withColumn("fingerprint", fingerprint(*DEDUP_COLUMNS))

    def write_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        append_validated_batch(
            validate_file_records(batch_df, current_year), destination, batch_id
        )

    return start(
        fingerprinted_df.dropDuplicates(["fingerprint"]),
        write_batch,
        checkpoint,
        interval,
    )


def start_applicant_file_stream(
    files: DataFrame,
    destination: Destination,
    checkpoint: Location,
    interval: str | None = None,
    current_year: int | None = None,
    headers: Mapping[str, str] = APPLICANT_HEADERS,
) -> StreamingQuery:
    """Parse a stream with one file's text per row, and append the records, deduplicated across files."""
    return start_record_stream(
        parse_file_records(files, headers),
        destination,
        checkpoint,
        interval,
        current_year,
    )


def stream_applicant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files as a stream, deduplicating rows across files."""
    folder = new_scratch_location(spark, "applicant-stream")
    destination = Destination.under(folder)
    files = replay_as_stream(spark, raw_source(data_dir, "applicant_files"))
    start_applicant_file_stream(
        files, destination, folder / "checkpoint", current_year=EXPORT_YEAR
    ).awaitTermination()
    return destination.target.read()


def start_education_stream(
    documents: DataFrame,
    destination: Destination,
    checkpoint: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid document as a warehouse row with its ``source_id``, and quarantine the rest. Stateless."""
    destination.target.create(
        StructType([StructField("source_id", StringType()), *EDUCATION_WAREHOUSE])
    )

    def write_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        append_validated_batch(
            check_for_warehouse(batch_df, keep=[ID_COLUMN]).withColumnRenamed(
                ID_COLUMN, "source_id"
            ),
            destination,
            batch_id,
        )

    return start(documents, write_batch, checkpoint, interval)


def stream_education_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the education documents as a stream, and append each to the warehouse table exactly once."""
    folder = new_scratch_location(spark, "education-stream")
    destination = Destination.under(folder)
    documents = replay_as_stream(spark, raw_source(data_dir, "education_docs"))
    start_education_stream(
        documents, destination, folder / "checkpoint"
    ).awaitTermination()
    return destination.target.read()
