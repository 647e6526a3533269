"""Replay quarantined grades after converting decimal commas to decimal points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.typed import comma_to_point
from peneira.operators.columns import select_ordered
from peneira.operators.conform import IS_VALID, QUARANTINE_SCHEMA, accepted
from peneira.plans.loads.collections import grade_load
from peneira.records.collections import GRADES
from peneira.schemas import source_name
from peneira.sinks.destination import Destination
from peneira.sinks.target import Batch
from peneira.sources.documents import ERROR_COLUMN
from peneira.sources.raw_tables import raw_source


def replay_quarantine(destination: Destination) -> DataFrame:
    """Move quarantined grades that now pass validation to the target, and return each record's outcome.

    The append's batch ID is derived from the quarantine version, so retrying a replay that failed before
    rewriting the quarantine does not insert duplicates.
    """
    quarantine = destination.quarantine
    quarantine.create(QUARANTINE_SCHEMA)
    batch = Batch("quarantine-replay", quarantine.version())
    record_schema = ", ".join(
        f"{name} string"
        for name in (*map(source_name, GRADES.schema.names), ERROR_COLUMN)
    )
    entries = quarantine.read().select(
        F.struct("*").alias("entry"),
        F.inline(F.array(F.from_json("record", record_schema))),
    )

    repaired = entries.withColumns(
        {"raw_value": F.col("nota"), "nota": comma_to_point("nota")}
    )
    validated = GRADES.check(repaired, keep=["entry", "raw_value"])
    destination.target.append(
        select_ordered(accepted(validated), GRADES.schema.names), batch
    )
    quarantine.replace(validated.where(~F.col(IS_VALID)).select("entry.*"))
    return validated.select(
        "entry.source_id", "raw_value", "nota", F.col(IS_VALID).alias("recovered")
    )


def recover_rejected_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grades, then recover those that were rejected only for a decimal comma."""
    destination = Destination.in_scratch(spark, "grades")
    grade_load(spark, raw_source(data_dir, "grades")).replace(destination)
    return replay_quarantine(destination)
