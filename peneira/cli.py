"""The command line: ``python -m peneira --help``. A scheduler calls it, and reads success from the exit code."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from peneira.catalog import QUERIES
from peneira.config import Config
from peneira.plans.incremental.applications import ORIGINS, merge_export
from peneira.plans.incremental.archive import ROWS_PER_FILE, SHEET_ORDER, GradeArchive
from peneira.plans.incremental.education import insert_missing
from peneira.plans.incremental.history import StatusHistory
from peneira.plans.incremental.mart import GradeMart
from peneira.plans.incremental.recovery import replay_quarantine
from peneira.plans.incremental.students import StudentStates, merge_student_documents
from peneira.plans.loads import daily, dossiers, edition
from peneira.plans.loads.applicants import build_applicant_file_load
from peneira.plans.loads.catch_up import DailyGrades
from peneira.plans.loads.consolidate import consolidate_folder
from peneira.plans.loads.publish import publish_by_state
from peneira.plans.loads.runner import Load, LoadRefused
from peneira.plans.privacy import pseudonyms
from peneira.plans.privacy.purge import RawStore
from peneira.records.applicants import export_names
from peneira.session import build_session
from peneira.sinks.csv_files import Publication
from peneira.sinks.indexed_table import IndexedTable
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch
from peneira.sources.documents import read_collection
from peneira.sources.raw_tables import EXPORTS, read_raw
from peneira.storage import Location
from peneira.streaming.landing import LandingFolder
from peneira.streaming.loads import start_applicant_file_stream, start_education_stream
from peneira.streaming.matching import MatchedGrades
from peneira.streaming.monitors import (
    start_grade_quality_stream,
    start_headcount_stream,
)
from peneira.streaming.runner import read_stream

log = logging.getLogger(__name__)

FILE_JOB = "load_applicant_files"
UPSERT_TABLES = (
    "current_students",
    "applications",
    "student_states",
    "status_history",
    "grade_mart",
    "grade_archive",
)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _config(path: str) -> Config:
    try:
        return Config.from_file(path)
    except KeyError as variable:
        raise argparse.ArgumentTypeError(
            f"the environment variable {variable} is not set"
        ) from None
    except (OSError, TypeError, ValueError) as problem:
        raise argparse.ArgumentTypeError(str(problem)) from None


def _secret(variable: str) -> bytes:
    if (
        len(secret := os.environ.get(variable, "").encode())
        < pseudonyms.MIN_SECRET_BYTES
    ):
        raise argparse.ArgumentTypeError(
            f"set {variable} to a secret of {pseudonyms.MIN_SECRET_BYTES} bytes or more"
        )
    return secret


def _build_daily_loads(
    spark: SparkSession, config: Config, jobs: Sequence[str] = daily.JOBS
) -> list[Load]:
    headers = config.applicant_headers()
    return [
        daily.build_load(spark, job, config.source, config.current_year, headers)
        for job in jobs
    ]


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job over a folder of raw tables, and show or store its result."""
    result = QUERIES[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one load. Give the same run id again to resume it."""
    config = arguments.config
    warehouse = arguments.config.open_warehouse(spark)
    if arguments.job == FILE_JOB:
        header_report = ParquetTable(warehouse.folder / FILE_JOB / "unknown_headers")
        deliveries = config.source("applicant_files")
        job = build_applicant_file_load(
            spark,
            deliveries,
            header_report,
            config.current_year,
            config.applicant_headers(),
        )
    else:
        [job] = _build_daily_loads(spark, config, [arguments.job])
    print(daily.run_load(job, warehouse, arguments.run_id, arguments.strict))


def run_day(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the six daily loads for one day, skipping those that are done."""
    config = arguments.config
    print(
        *daily.run_day(
            arguments.day,
            _build_daily_loads(spark, config),
            config.open_warehouse(spark),
        ),
        sep="\n",
    )


def reload_strictly(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replace each warehouse table only if all its rows fit, and fail afterwards if any was refused."""
    report = daily.reload_strictly(
        _build_daily_loads(spark, arguments.config),
        arguments.config.open_warehouse(spark),
    )
    report.show(truncate=False)
    if refused := report.where("outcome = 'refused'").first():
        raise LoadRefused(
            refused.job,
            refused.n_bad,
            None if refused.n_bad else "its source has the wrong layout",
        )


def catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the grades of every day in a range that is not done yet."""
    grades = DailyGrades(Location(spark, arguments.config.warehouse) / "daily_grades")
    documents = read_collection(spark, arguments.config.source("grades"))
    grades.catch_up(documents, arguments.first_day, arguments.last_day).show()


def publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the loaded applicant table as one CSV folder per state."""
    applicants = (
        arguments.config.open_warehouse(spark)
        .destination("load_applicants")
        .target.read()
    )
    publish_by_state(
        applicants, Publication(Location(spark, arguments.location))
    ).show()


def publish_edition(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clean all six tables and publish them together as one CSV edition."""
    publication = Publication(Location(spark, arguments.location))
    edition.publish_edition(_build_daily_loads(spark, arguments.config), publication)
    print(f"published {publication.current.uri}")
    for stale in publication.stale_editions():
        print(f"no longer needed: {stale.uri}")


def consolidate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Unite a folder of CSV files by their column names, and publish them under one header."""
    publication = Publication(Location(spark, arguments.location))
    print(
        consolidate_folder(
            Location(spark, arguments.folder),
            publication,
            Location(spark, arguments.reports),
        )
    )


def export_dossiers(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a nested JSON dossier per student, with their bootcamp, education and grades."""
    collections = (
        read_collection(spark, arguments.config.source(name))
        for name in dossiers.SOURCES
    )
    print(
        dossiers.export_dossiers(
            *collections,
            Publication(Location(spark, arguments.location)),
            arguments.part_size,
        )
    )


def pseudonymise(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the exports, students and grades of a data folder with names, tax ids and contacts replaced."""
    tables = {
        name: read_raw(spark, arguments.data_dir, name, spread=True)
        for name in pseudonyms.SUMMARY_COLUMNS
    }
    pseudonyms.write_pseudonymized_copies(
        tables, Location(spark, arguments.location), arguments.secret
    )


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite a table as few ordered and indexed files, and list the files that it no longer needs."""
    files = IndexedTable(
        ParquetTable(Location(spark, arguments.table)), arguments.order
    )
    for unused in files.compact(arguments.max_rows):
        print(f"no longer needed: {unused}")


def purge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Erase deleted students from the warehouse's copies of the raw tables, which the first run takes."""
    store = RawStore(Location(spark, arguments.config.warehouse) / "raw")
    if arguments.config.data_dir:
        store.copy_from(arguments.config.data_dir)
    store.purge().groupBy("source").count().show()


def recover_grades(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Move the quarantined grades that only had a decimal comma into the grade table."""
    replayed = replay_quarantine(
        arguments.config.open_warehouse(spark).destination("load_grades")
    )
    replayed.groupBy("recovered").count().show()


def sync_education(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Insert into the relational education table only the rows that it lacks."""
    documents = read_collection(spark, arguments.config.source("education_docs"))
    destination = arguments.config.open_warehouse(spark).destination(
        daily.RELATIONAL_JOB
    )
    print(f"inserted {insert_missing(documents, destination)} rows")


def merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge what the sources hold now into a stored table, as one numbered batch."""
    config = arguments.config
    warehouse = arguments.config.open_warehouse(spark)
    destination = warehouse.destination(arguments.table)
    batch = Batch("merge", arguments.batch)
    match arguments.table:
        case "current_students":
            merge_student_documents(
                read_collection(spark, config.source("students")), destination, batch
            )
        case "applications":
            naming = partial(export_names, headers=config.applicant_headers())
            for origin, name in zip(ORIGINS, EXPORTS):
                export, _ = config.source(name).read_named(spark, naming)
                merge_export(
                    export,
                    origin,
                    destination,
                    Batch(name, arguments.batch),
                    config.current_year,
                )
        case "student_states":
            states = StudentStates(destination)
            states.merge_snapshot(
                read_collection(spark, config.source("students")), Batch("snapshot")
            )
            states.merge_changes(config.source("student_changes").read(spark), batch)
        case "grade_mart":
            documents = (
                read_collection(spark, config.source(name))
                for name in ("grades", "students", "bootcamps")
            )
            GradeMart(warehouse.folder / arguments.table).refresh(*documents, batch)
        case "grade_archive":
            GradeArchive(destination).add(
                read_collection(spark, config.source("grades")), batch
            )
        case "status_history":
            StatusHistory(warehouse.folder / arguments.table).merge(
                config.source("student_changes").read(spark), batch
            )


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Process the files that have landed since the last run, or keep doing so at an interval."""
    config = arguments.config
    warehouse = arguments.config.open_warehouse(spark)
    interval = arguments.interval
    job = f"stream_{arguments.name}"
    folder = warehouse.folder / job
    destination = warehouse.destination(job)
    checkpoint = folder / "checkpoint"
    figures = ParquetTable(folder / "figures")

    def arriving(name: str):
        return read_stream(spark, config.source(name))

    match arguments.name:
        case "applicant_files" if (
            files := config.source("applicant_files")
        ).format == "csv":
            LandingFolder(
                files,
                destination,
                folder,
                config.applicant_headers(),
                config.current_year,
            ).follow(interval)
            return
        case "applicant_files":
            files = arriving("applicant_files")
            year = config.current_year
            headers = config.applicant_headers()
            running = start_applicant_file_stream(
                files, destination, checkpoint, interval, year, headers
            )
        case "education":
            running = start_education_stream(
                arriving("education_docs"), destination, checkpoint, interval
            )
        case "grade_quality":
            running = start_grade_quality_stream(
                arriving("grades"), figures, checkpoint, interval
            )
        case "headcount":
            running = start_headcount_stream(
                arriving("student_changes"), destination, figures, checkpoint, interval
            )
        case _:
            running = MatchedGrades(folder).start(
                arriving("grades"), arriving("students"), interval
            )
    running.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peneira", description="Clean and load applicant and student records."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs that `query` can run.")

    def command(run: Callable, configured: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        added.set_defaults(run=run)
        if configured:
            added.add_argument(
                "--config", type=_config, required=True, help="a TOML file"
            )
        return added

    options = command(query, configured=False)
    options.add_argument("name", choices=QUERIES, metavar="name", help="see `list`")
    options.add_argument("--data-dir", required=True)
    options.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )

    options = command(load)
    options.add_argument("job", choices=(*daily.JOBS, FILE_JOB))
    options.add_argument("--run-id")
    options.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining rows"
    )

    command(run_day).add_argument("day", type=dt.date.fromisoformat)
    command(reload_strictly)
    options = command(catch_up)
    options.add_argument("first_day", type=dt.date.fromisoformat)
    options.add_argument("last_day", type=dt.date.fromisoformat)
    command(publish).add_argument("location")
    command(publish_edition).add_argument("location")
    options = command(consolidate, configured=False)
    options.add_argument("folder")
    options.add_argument("location")
    options.add_argument(
        "--reports",
        required=True,
        help="a folder for the tables of headers and overlong records",
    )
    options = command(export_dossiers)
    options.add_argument("location")
    options.add_argument(
        "--part-size",
        type=int,
        default=dossiers.PART_SIZE,
        help="the most records in a document",
    )
    options = command(pseudonymise, configured=False)
    options.add_argument("location")
    options.add_argument("--data-dir", required=True)
    options.add_argument(
        "--secret-variable",
        dest="secret",
        type=_secret,
        default=pseudonyms.SECRET_ENV_VAR,
    )
    options = command(compact, configured=False)
    options.add_argument("table", help="the table's folder")
    options.add_argument(
        "--order",
        nargs="+",
        default=SHEET_ORDER,
        help="its key; by default the grade archive's",
    )
    options.add_argument("--max-rows", type=int, default=ROWS_PER_FILE)
    command(purge)
    command(recover_grades)
    command(sync_education)

    options = command(merge)
    options.add_argument("table", choices=UPSERT_TABLES)
    options.add_argument(
        "--batch",
        type=int,
        required=True,
        help="a number above that of the last batch merged",
    )

    options = command(stream)
    options.add_argument(
        "name",
        choices=(
            "applicant_files",
            "education",
            "grade_quality",
            "headcount",
            "matches",
        ),
    )
    options.add_argument("--interval", help='such as "1 minute"')
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and give the exit code."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            *(
                f"{name}: {_get_docstring_summary(function)}"
                for name, function in QUERIES.items()
            ),
            sep="\n",
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("peneira").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except (LoadRefused, daily.DailyRunFailed, OSError) as failure:
        log.error("%s", failure)
        return 1
    return 0
