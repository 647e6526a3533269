"""Incrementally sync the relational education table without re-appending the whole collection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from peneira.operators.columns import select_ordered
from peneira.operators.conform import accepted
from peneira.records.education import check_for_relational
from peneira.schemas import EDUCATION_RELATIONAL
from peneira.sinks.destination import Destination
from peneira.sinks.staging import stage_rows
from peneira.sources.raw_tables import read_raw

log = logging.getLogger(__name__)


def insert_missing(documents: DataFrame, destination: Destination) -> int:
    """Append the cleaned rows missing from the existing target and return the number inserted.

    Rows are compared on all seven columns because a student's records share the same ID.
    """
    incoming = accepted(check_for_relational(documents))
    existing = select_ordered(destination.target.read(), incoming.columns)
    missing = stage_rows(
        destination.staging.fresh("missing"), incoming.subtract(existing)
    )
    if missing.n_rows:
        destination.target.append(missing)
    log.info("inserted %d education rows", missing.n_rows)
    return missing.n_rows


def sync_education_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing education rows in two simulated daily runs; the second run inserts nothing."""
    destination = Destination.in_scratch(spark, "education-sync")
    destination.target.create(EDUCATION_RELATIONAL)
    documents = read_raw(spark, data_dir, "education_docs", spread=True)
    for _ in range(2):
        insert_missing(documents, destination)
    return destination.target.read()
