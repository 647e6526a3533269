"""Small tables of live metrics, each overwritten after every micro-batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peneira.functions.dates import as_utc
from peneira.functions.expressions import column
from peneira.operators.conform import IS_VALID
from peneira.plans.incremental.students import StudentStates
from peneira.records.collections import GRADES, with_created_at
from peneira.session import temporary_settings
from peneira.sinks.destination import Destination
from peneira.sinks.indexed_table import FILE_COLUMN
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.raw_tables import raw_source
from peneira.storage import Location
from peneira.streaming.runner import replay_as_stream, start
from peneira.workspace import new_scratch_location

LATE_AFTER_HOURS = 168
DAY_STATE_PARTITIONS = 8
_GROUP_COLUMNS = ("id_bootcamp", "status_no_bootcamp")


def compute_daily_grade_quality(documents: DataFrame) -> DataFrame:
    """Compute data quality metrics for grade documents by creation date. Accepts batch or streaming input."""
    validated_df = GRADES.check(
        with_created_at(documents),
        ["dataInscricao"],
        keep=["created_at", "data_inscricao"],
    )
    enrolled_at = column("dataInscricao")
    delay_in_microseconds = F.unix_micros(as_utc("created_at")) - F.unix_micros(
        enrolled_at
    )
    return validated_df.groupBy(
        column("created_at").cast("date").alias("stored_on")
    ).agg(
        F.count("*").alias("n_docs"),
        F.count_if(~column(IS_VALID)).alias("n_unfit"),
        F.count_if((column("data_inscricao") != "") & enrolled_at.isNull()).alias(
            "n_bad_date"
        ),
        F.count_if(delay_in_microseconds > LATE_AFTER_HOURS * 3_600_000_000).alias(
            "n_late"
        ),
        F.avg("nota").alias("mean_grade"),
    )


def start_grade_quality_stream(
    documents: DataFrame,
    figures: ParquetTable,
    checkpoint: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the ``compute_daily_grade_quality`` metrics current. State is one row per day, so it is never evicted."""
    daily_metrics = compute_daily_grade_quality(documents)
    figures.create(daily_metrics.schema)

    def write_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        # State is committed only if the batch is computed, so a replayed batch is rewritten rather than skipped.
        figures.replace(batch_df)

    # A stream's shuffle partition count is fixed when it starts, and each partition has its own state store.
    with temporary_settings(
        daily_metrics.sparkSession,
        {"spark.sql.shuffle.partitions": str(DAY_STATE_PARTITIONS)},
    ):
        return start(daily_metrics, write_batch, checkpoint, interval, mode="complete")


def stream_grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the grade feed with daily counts of documents, invalid grades, unparseable dates and late entries."""
    folder = new_scratch_location(spark, "grade-quality")
    metrics_table = ParquetTable(folder / "figures")
    documents = replay_as_stream(spark, raw_source(data_dir, "grades"))
    start_grade_quality_stream(
        documents, metrics_table, folder / "checkpoint"
    ).awaitTermination()
    return metrics_table.read()


def compute_headcount(states: DataFrame, *extra_group_columns: Column) -> DataFrame:
    """Count students per bootcamp and status, with each group's latest change timestamp."""
    return states.groupBy(*extra_group_columns, *_GROUP_COLUMNS).agg(
        F.count("*").alias("n_students"), F.max("changed_at").alias("last_changed_at")
    )


def start_headcount_stream(
    changes: DataFrame,
    students: Destination,
    figures: ParquetTable,
    checkpoint: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each student's latest change into ``students``, and write ``compute_headcount`` totals to ``figures``.

    A max timestamp cannot be retracted when its student leaves the group, so partial aggregates are kept per student
    data file. Files are immutable, so each batch aggregates only the new files and then combines all the partials.
    """
    states = StudentStates(students)
    partial_counts = ParquetTable(figures.location / "by_file")
    figures.create(compute_headcount(changes).schema)

    def write_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        states.merge_changes(batch_df, batch_id)
        current_files = set(students.target.part_names())
        counted_files = set(partial_counts.part_names())
        new_counts = compute_headcount(
            states.read_files(current_files - counted_files), column(FILE_COLUMN)
        )
        partial_counts.replace_parts(
            new_counts, FILE_COLUMN, counted_files - current_files, batch_id
        )
        aggregations = F.sum("n_students").alias("n_students"), F.max(
            "last_changed_at"
        ).alias("last_changed_at")
        figures.replace(
            partial_counts.read().groupBy(*_GROUP_COLUMNS).agg(*aggregations), batch_id
        )

    return start(changes, write_batch, checkpoint, interval)


def stream_bootcamp_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a live count of students per bootcamp and status as they move, leave and return."""
    folder = new_scratch_location(spark, "headcount")
    metrics_table = ParquetTable(folder / "figures")
    changes = replay_as_stream(spark, raw_source(data_dir, "student_changes"))
    start_headcount_stream(
        changes, Destination.under(folder), metrics_table, folder / "checkpoint"
    ).awaitTermination()
    return metrics_table.read()
