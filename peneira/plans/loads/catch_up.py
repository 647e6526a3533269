"""Backfill any number of missed daily grade loads in a single pass over the collection."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.dates import format_date
from peneira.functions.expressions import is_one_of
from peneira.operators.columns import create_small_dataframe
from peneira.operators.conform import IS_VALID, REJECTION_REASON, accepted
from peneira.records.collections import GRADES, with_created_at
from peneira.sinks.parquet_table import ParquetTable
from peneira.sources.raw_tables import read_raw
from peneira.storage import Location
from peneira.workspace import materialize, new_scratch_location

# Date of the first daily load.
START_DAY = dt.date(2024, 9, 5)
LAST_EXPORTED_DAY = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class DailyGrades:
    """A grade table and its quarantine, each with one overwritable partition per ``run_day``.

    Documents are partitioned by creation date. The ``start_day`` partition also includes all older
    documents and those without a timestamp.
    """

    folder: Location
    start_day: dt.date = START_DAY

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(self.folder / "table")

    @property
    def quarantine(self) -> ParquetTable:
        return ParquetTable(self.folder / "quarantine")

    def finished_days(self) -> dict[str, dict]:
        """Return the row counts for each completed day, keyed by ISO date."""
        checkpoint_dir = self.folder / "finished_days"
        latest_file = checkpoint_dir.last_name("*.json")
        return (checkpoint_dir / latest_file).read_json() if latest_file else {}

    def catch_up(
        self, documents: DataFrame, first_day: dt.date, last_day: dt.date
    ) -> DataFrame:
        """Backfill the pending days in the inclusive date range and return row counts for every day in it."""
        days = [
            str(first_day + dt.timedelta(offset))
            for offset in range((last_day - first_day).days + 1)
        ]
        completed = self.finished_days()
        if pending_days := [day for day in days if day not in completed]:
            self.load_days(documents, pending_days)

        history = sorted(self.finished_days().items())
        running_totals = itertools.accumulate(
            counts["n_loaded"] for _, counts in history
        )
        report = [
            {"run_day": day, **counts, "n_total": total}
            for (day, counts), total in zip(history, running_totals)
        ]
        schema = "run_day date, n_read bigint, n_rejected bigint, n_loaded bigint, n_total bigint"
        return create_small_dataframe(self.folder.spark, report, schema).where(
            F.col("run_day").between(first_day, last_day)
        )

    def load_days(self, documents: DataFrame, days: Sequence[str]) -> None:
        """Overwrite the partitions for the given ISO dates, leaving other partitions unchanged."""
        run_day = F.greatest(F.col("created_at").cast("date"), F.lit(self.start_day))
        in_range = self._stored_within(with_created_at(documents), days).withColumn(
            "run_day", run_day
        )
        validated = materialize(
            GRADES.check(
                in_range.where(is_one_of(format_date("run_day"), days)),
                keep=["run_day"],
            )
        )

        rejected = validated.where(~F.col(IS_VALID)).select(
            "run_day", f"{REJECTION_REASON}.*"
        )
        self.quarantine.replace_parts(rejected, "run_day", days)
        self.table.replace_parts(accepted(validated), "run_day", days)

        daily_counts = validated.groupBy(format_date("run_day").alias("day")).agg(
            F.count("*"), F.count_if(IS_VALID)
        )
        counts = dict.fromkeys(days, (0, 0)) | {
            day: (n_read, n_loaded) for day, n_read, n_loaded in daily_counts.collect()
        }
        completed = self.finished_days() | {
            day: {
                "n_read": n_read,
                "n_rejected": n_read - n_loaded,
                "n_loaded": n_loaded,
            }
            for day, (n_read, n_loaded) in counts.items()
        }
        checkpoint_dir = self.folder / "finished_days"
        checkpoint_dir.create_json(
            f"{len(checkpoint_dir.names()) + 1:010d}.json", completed
        )

    def _stored_within(self, documents: DataFrame, days: Sequence[str]) -> DataFrame:
        """Filter on the raw timestamp column so that predicate pushdown can skip files outside the date range."""
        created_at = F.col("created_at")
        before_end = created_at < F.lit(
            dt.date.fromisoformat(max(days)) + dt.timedelta(1)
        ).cast("timestamp_ntz")
        if min(days) <= str(self.start_day):
            return documents.where(before_end | created_at.isNull())
        return documents.where(
            before_end & (created_at >= F.lit(min(days)).cast("timestamp_ntz"))
        )


def catch_up_grade_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each day since ``START_DAY`` with only that day's new grades, and return daily row counts."""
    grades = read_raw(spark, data_dir, "grades", spread=True)
    return DailyGrades(new_scratch_location(spark, "daily-grades")).catch_up(
        grades, START_DAY, LAST_EXPORTED_DAY
    )
