"""Extract, validation and write steps shared by all loads."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peneira.operators.conform import rejected
from peneira.sinks.csv_files import Publication
from peneira.sinks.destination import Destination
from peneira.sinks.staging import StagedRows, run_once, stage_validated_rows
from peneira.sinks.target import Batch, MaterializedRows
from peneira.sources.source import MissingSourceError
from peneira.storage import Location

log = logging.getLogger(__name__)

LOADED, SKIPPED = "loaded", "skipped"
# In a deduplicated extract, this column holds the number of source rows that each row represents.
COPY_COUNT_COLUMN = "n_copies"


@dataclass(frozen=True)
class LoadReport:
    """Row count reconciliation for a load: ``n_read`` is the sum of the other three counts.

    ``remarks`` holds any warnings about schema drift in the source.
    """

    job: str
    n_read: int = 0
    n_repeated: int = 0
    n_rejected: int = 0
    n_loaded: int = 0
    outcome: str = SKIPPED
    remarks: str | None = None


class LoadRefused(ValueError):
    """Raised on a source schema mismatch or, in strict mode, on invalid rows. The target is left unchanged."""

    def __init__(self, job: str, n_bad: int = 0, reason: str | None = None):
        super().__init__(
            f"{job}: {reason or f'{n_bad} rows do not fit the declared schema'}"
        )
        self.n_bad = n_bad


def _new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Load:
    """An ETL job in which ``extract`` reads the source and ``check`` cleans it and conforms it to ``schema``.

    Rerunning a load with the same ``run_id`` resumes after its last completed stage. If the source is empty
    or missing, the load is reported as skipped and the target is unchanged. Before an extract is staged, ``inspect``
    may return warnings about the source schema; any warning fails a strict load.
    """

    job: str
    schema: StructType
    extract: Callable[[], DataFrame]
    check: Callable[[DataFrame], DataFrame]
    stages_extract: bool = False
    inspect: Callable[[], Sequence[str]] = tuple

    def replace(
        self, destination: Destination, run_id: str | None = None, strict: bool = False
    ) -> LoadReport:
        """Overwrite the target and quarantine. If ``strict``, any invalid row raises ``LoadRefused`` instead."""

        def write_outputs(staged: StagedRows) -> None:
            destination.quarantine.replace(staged.rejected)
            destination.target.replace(staged.accepted)

        return self._run(
            destination.staging / (run_id or _new_run_id()), strict, write_outputs
        )

    def replace_and_read(self, destination: Destination) -> DataFrame | None:
        """Overwrite as in ``replace`` and return the loaded rows, or None if the load was skipped.

        The result includes any extra columns passed through by ``check``, which are not written to the target.
        """
        written = []

        def write_outputs(staged: StagedRows) -> None:
            target_schema = StructType(
                [staged.accepted.schema[name] for name in self.schema.names]
            )
            destination.quarantine.replace(staged.rejected)
            destination.target.replace(
                MaterializedRows(
                    staged.accepted.folder, target_schema, staged.accepted.n_rows
                )
            )
            written.append(staged.accepted)

        self._run(destination.staging / _new_run_id(), False, write_outputs)
        return written[0].read() if written else None

    def append(
        self,
        destination: Destination,
        run_id: str | None = None,
        strict: bool = False,
        export: Publication | None = None,
    ) -> LoadReport:
        """Append rows to the target, idempotently per ``run_id``, first publishing them as CSV if ``export`` is set."""
        batch_id = Batch(run_id or _new_run_id())

        def write_outputs(staged: StagedRows) -> None:
            destination.quarantine.append(staged.rejected, batch_id)
            if export is not None:
                export.publish_csv(staged.accepted.read())
            destination.target.append(staged.accepted, batch_id)

        return self._run(destination.staging / batch_id.writer, strict, write_outputs)

    def trial(self, spark: SparkSession) -> DataFrame:
        """Run the load into a scratch table and return that table, which is empty if the load was skipped."""
        destination = Destination.in_scratch(spark, self.job)
        self.replace(destination)
        destination.target.create(self.schema)
        return destination.target.read()

    def _run(
        self,
        staging_dir: Location,
        strict: bool,
        write_outputs: Callable[[StagedRows], None],
    ) -> LoadReport:
        extract, metadata = self.extract, {}
        try:
            if self.stages_extract:
                extract, metadata = self._staged_extract(
                    staging_dir / "extract", strict
                )
            staged = stage_validated_rows(
                staging_dir / "checked", lambda: self._checked(extract(), strict)
            )
        except MissingSourceError as error:
            log.warning("%s skipped, target unchanged: %s", self.job, error)
            return LoadReport(self.job)

        n_loaded = staged.accepted.n_rows
        n_rejected = staged.rejections.n_rows
        n_validated = n_loaded + n_rejected
        if not n_validated:
            log.warning("%s skipped, target unchanged: the source is empty", self.job)
            return LoadReport(self.job)
        if strict and n_rejected:
            raise LoadRefused(self.job, n_rejected)

        write_outputs(staged)
        n_read = metadata.get("n_rows", n_validated)
        report = LoadReport(
            self.job,
            n_read,
            n_read - n_validated,
            n_rejected,
            n_loaded,
            LOADED,
            metadata.get("remarks"),
        )
        log.info("%s", report)
        return report

    def _checked(self, df: DataFrame, strict: bool) -> DataFrame:
        validated = self.check(df)
        # This count scans only the columns that can fail validation, so failing here is much cheaper than staging.
        if strict and (n_rejected := rejected(validated).count()):
            raise LoadRefused(self.job, n_rejected)
        return validated

    def _staged_extract(
        self, staging_dir: Location, strict: bool
    ) -> tuple[Callable[[], DataFrame], dict]:
        """Stage the extract and return a reader for it, plus metadata with the source row count and schema warnings."""
        spark = staging_dir.spark

        def raise_if_strict(warnings: str | None) -> None:
            if warnings and strict:
                raise LoadRefused(self.job, reason=warnings)

        def write_extract(output_dir: Location) -> dict:
            if warnings := "; ".join(self.inspect()) or None:
                log.warning("%s: %s", self.job, warnings)
            raise_if_strict(warnings)
            df = self.extract()
            df.write.parquet(output_dir.uri)
            n_read = (
                F.sum(COPY_COUNT_COLUMN)
                if COPY_COUNT_COLUMN in df.columns
                else F.count("*")
            )
            staged = spark.read.schema(df.schema).parquet(output_dir.uri)
            return {
                "schema": df.schema.jsonValue(),
                "n_rows": staged.agg(n_read).first()[0] or 0,
                "remarks": warnings,
            }

        output_dir, metadata = run_once(staging_dir, write_extract)
        raise_if_strict(metadata.get("remarks"))
        return (
            lambda: spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
                output_dir.uri
            ),
            metadata,
        )
