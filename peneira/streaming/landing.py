"""Ingest applicant CSV files of any size from a landing folder, parsing each with its own header.

Spark's CSV stream would apply one header to all files, and a whole-text stream holds each file in a single cell, so
two queries are chained instead. The first streams only file paths and parses each micro-batch into Parquet using the
header mapping. The second streams those records, deduplicates them and loads them. This also removes duplicate
writes by the first query, so the two need no shared commit, and a batch's cost depends only on its own files.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peneira.records.applicant_files import read_folder_records
from peneira.session import temporary_settings
from peneira.sinks.destination import Destination
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.source import Source
from peneira.storage import Location
from peneira.streaming.loads import start_record_stream
from peneira.streaming.runner import read_stream, start
from peneira.workspace import cached

_RECORDS_SCHEMA = "file_id bigint, answers array<string>, overlong struct<file_id: bigint, index: bigint, text: string>"
_TASKS_PER_CORE = 2


def _get_task_count(spark: SparkSession) -> int:
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _configure_small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap listing and read parallelism. Spark would otherwise use a task to list each file and one to read every few."""
    config_keys = (
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        "spark.sql.files.maxPartitionNum",
    )
    return temporary_settings(
        spark, dict.fromkeys(config_keys, str(_get_task_count(spark)))
    )


@dataclass(frozen=True)
class LandingFolder:
    """Incremental loader for the ``files`` of a ``csv_source``. Progress is tracked in the ``work`` folder."""

    files: Source
    destination: Destination
    work: Location
    headers: Mapping[str, str]
    current_year: int | None = None

    @property
    def unknown_headers(self) -> ParquetTable:
        """Table of each ``header`` that maps to no column, with the ``file_id`` of every file that contains it."""
        return ParquetTable(self.work / "unknown_headers")

    def follow(self, interval: str | None = None) -> None:
        """Load the files that arrived since the last run. With an ``interval``, run until either query terminates."""
        with ExitStack() as stack:
            stack.enter_context(_configure_small_file_reads(self.work.spark))
            queries = []
            for start_query in (self._start_parsing, self._start_loading):
                queries.append(query := start_query(interval))
                stack.callback(query.stop)
                if not interval:
                    query.awaitTermination()
            while not any(query.awaitTermination(1) for query in queries):
                pass

    def _start_parsing(self, interval: str | None) -> StreamingQuery:
        return start(
            read_stream(self.work.spark, self.files),
            self._parse,
            self.work / "parsing",
            interval,
        )

    def _start_loading(self, interval: str | None) -> StreamingQuery:
        records = read_stream(
            self.work.spark,
            Source((self.work / "records" / "*").uri, schema=_RECORDS_SCHEMA),
        )
        return start_record_stream(
            records,
            self.destination,
            self.work / "checkpoint",
            interval,
            self.current_year,
        )

    def _parse(self, batch_df: DataFrame, batch_id: Batch) -> None:
        spark = self.work.spark
        paths = [path for (path,) in batch_df.collect()]
        if not paths or self.unknown_headers.holds(batch_id):
            return
        parsed_df = read_folder_records(spark, self.files.only(paths), self.headers)
        with cached(parsed_df.coalesce(_get_task_count(spark))) as cached_df:
            # Distinguish identical overlong records by row number, so a replayed batch assigns the same indexes.
            row_number = F.row_number().over(
                Window.partitionBy("file_id", "overlong.text").orderBy("file_id")
            )
            indexed_record = F.struct(
                "file_id", row_number.cast("bigint").alias("index"), "overlong.text"
            )
            overlong_df = cached_df.where("overlong is not null").withColumn(
                "overlong", indexed_record
            )
            records = (
                cached_df.where("answers is not null").union(overlong_df).drop("header")
            )
            records.write.parquet(
                (self.work / "records").fresh(f"batch-{batch_id.number}").uri
            )
            self.unknown_headers.append(
                cached_df.where("header is not null").select("file_id", "header"),
                batch_id,
            )
