"""Orchestrate the daily run of all six loads and the strict warehouse reload."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peneira.operators.columns import create_small_dataframe
from peneira.plans.loads import collections
from peneira.plans.loads.applicants import build_applicant_load
from peneira.plans.loads.runner import SKIPPED, Load, LoadRefused, LoadReport
from peneira.records.applicants import EXPORT_YEAR
from peneira.schemas import APPLICANT_HEADERS
from peneira.session import run_concurrently
from peneira.sinks.csv_files import Publication
from peneira.sinks.destination import Destination
from peneira.sinks.target import AppendTarget, OverwriteTarget
from peneira.sources.raw_tables import EXPORTS, raw_source
from peneira.sources.source import Source
from peneira.storage import Location
from peneira.workspace import new_scratch_location

log = logging.getLogger(__name__)

APPLICANT_JOB = "load_applicants"
RELATIONAL_JOB = "load_education_relational"
_COLLECTION_LOADS = {
    "load_education_warehouse": (
        collections.education_warehouse_load,
        "education_docs",
    ),
    RELATIONAL_JOB: (collections.education_relational_load, "education_docs"),
    "load_students": (collections.student_load, "students"),
    "load_grades": (collections.grade_load, "grades"),
    "load_bootcamps": (collections.bootcamp_load, "bootcamps"),
}
JOBS = (APPLICANT_JOB, *_COLLECTION_LOADS)
MAX_ATTEMPTS = 2
FAILED = "failed"
_REPORT_SCHEMA = "job string, n_read bigint, n_repeated bigint, n_rejected bigint, n_loaded bigint, outcome string"


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per job. ``targets`` redirects a job's output to a database or connector."""

    folder: Location
    targets: Mapping[str, OverwriteTarget | AppendTarget] = field(default_factory=dict)

    def destination(self, job: str) -> Destination:
        return Destination.under(self.folder / job, self.targets.get(job))

    @property
    def education_export(self) -> Publication:
        """The versioned CSV output of the relational load."""
        return Publication(self.folder / RELATIONAL_JOB / "csv")

    def run_log(self) -> DataFrame:
        """Return one row per job attempt across all days, with its outcome and row counts."""
        reader = self.folder.spark.read.schema(
            f"run_day date, {_REPORT_SCHEMA}, remarks string, error string"
        )
        return reader.option("recursiveFileLookup", "true").json(
            (self.folder / "run_log").uri
        )


class DailyRunFailed(RuntimeError):
    """Raised when jobs still fail after retrying. The other jobs have finished; ``reports`` covers all jobs."""

    def __init__(self, reports: Sequence[LoadReport]):
        super().__init__(
            f"failed jobs: {', '.join(report.job for report in reports if report.outcome == FAILED)}"
        )
        self.reports = reports


def build_load(
    spark: SparkSession,
    job: str,
    get_source: Callable[[str], Source],
    current_year: int | None = None,
    headers: Mapping[str, str] = APPLICANT_HEADERS,
) -> Load:
    """Build the load for a job in ``JOBS``. ``get_source`` resolves a raw table name to its source."""
    if job == APPLICANT_JOB:
        return build_applicant_load(
            spark, *map(get_source, EXPORTS), current_year, headers
        )
    build, table = _COLLECTION_LOADS[job]
    return build(spark, get_source(table))


def run_load(
    load: Load, warehouse: Warehouse, run_id: str | None = None, strict: bool = False
) -> LoadReport:
    """Run one load into its warehouse destination. The relational load appends; all others overwrite."""
    destination = warehouse.destination(load.job)
    if load.job == RELATIONAL_JOB:
        return load.append(destination, run_id, strict, warehouse.education_export)
    return load.replace(destination, run_id, strict)


def _run_with_logging(load: Load, warehouse: Warehouse, day: dt.date) -> LoadReport:
    log_dir = warehouse.folder / "run_log" / day.isoformat() / load.job
    if (log_dir / "finished.json").exists():
        log_entry = (log_dir / "finished.json").read_json()
        return LoadReport(
            **{name: value for name, value in log_entry.items() if name != "run_day"}
        )

    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            report = run_load(load, warehouse, run_id=f"day-{day}")
        except Exception as error:
            log.exception(
                "%s failed for %s, attempt %d of %d",
                load.job,
                day,
                attempt,
                MAX_ATTEMPTS,
            )
            failure = {
                "run_day": day,
                "job": load.job,
                "outcome": FAILED,
                "error": str(error),
            }
            log_dir.create_json(f"failure-{len(log_dir.names()) + 1:04d}.json", failure)
        else:
            # A job whose source has not arrived stays pending, so rerunning the day picks it up.
            name = (
                f"skipped-{len(log_dir.names()) + 1:04d}"
                if report.outcome == SKIPPED
                else "finished"
            )
            log_dir.create_json(f"{name}.json", {"run_day": day, **asdict(report)})
            return report
    return LoadReport(load.job, outcome=FAILED)


def run_day(
    day: dt.date, loads: Sequence[Load], warehouse: Warehouse
) -> list[LoadReport]:
    """Run the loads for one day, retrying each once on failure. Rerunning the day skips completed jobs."""
    reports = run_concurrently(
        warehouse.folder.spark,
        lambda load: _run_with_logging(load, warehouse, day),
        loads,
    )
    if any(report.outcome == FAILED for report in reports):
        raise DailyRunFailed(reports)
    return reports


def reload_strictly(loads: Sequence[Load], warehouse: Warehouse) -> DataFrame:
    """Overwrite each warehouse table only if all of its rows pass validation, and return each outcome."""

    def reload_table(load: Load) -> dict:
        try:
            report = run_load(load, warehouse, strict=True)
        except LoadRefused as error:
            log.warning("%s", error)
            return {
                "job": load.job,
                "n_bad": error.n_bad,
                "outcome": "refused",
                "n_written": 0,
            }
        outcome = SKIPPED if report.outcome == SKIPPED else "replaced"
        return {
            "job": load.job,
            "n_bad": 0,
            "outcome": outcome,
            "n_written": report.n_loaded,
        }

    spark = warehouse.folder.spark
    outcomes = run_concurrently(
        spark, reload_table, [load for load in loads if load.job != RELATIONAL_JOB]
    )
    return create_small_dataframe(
        spark, outcomes, "job string, n_bad bigint, outcome string, n_written bigint"
    )


def build_loads_from_folder(spark: SparkSession, data_dir: str) -> list[Load]:
    return [
        build_load(spark, job, partial(raw_source, data_dir), EXPORT_YEAR)
        for job in JOBS
    ]


def run_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six loads for one day and count every source row as duplicate, rejected or loaded."""
    warehouse = Warehouse(new_scratch_location(spark, "warehouse"))
    reports = run_day(
        dt.date(EXPORT_YEAR, 12, 31),
        build_loads_from_folder(spark, data_dir),
        warehouse,
    )
    return create_small_dataframe(
        spark, [asdict(report) for report in reports], _REPORT_SCHEMA
    )


def reload_warehouse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the five warehouse tables in strict mode, where one invalid value fails a table's entire load."""
    return reload_strictly(
        build_loads_from_folder(spark, data_dir),
        Warehouse(new_scratch_location(spark, "warehouse")),
    )
