"""Publish the applicant table as CSV extracts for regional teams."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.dates import format_date
from peneira.functions.expressions import matches
from peneira.operators.columns import create_small_dataframe
from peneira.records.applicants import get_valid_applicants
from peneira.sinks.csv_files import Publication, read_written_csv, upload_csv
from peneira.sources.raw_tables import read_exports
from peneira.storage import Location
from peneira.workspace import materialize, new_scratch_location

# The leading underscore stops readers of the state partitions from treating the manifest as a data file.
MANIFEST = "_manifest.json"
_MANIFEST_SCHEMA = (
    "state string, n_rows bigint, first_applied string, last_applied string"
)


def _build_manifest(df: DataFrame) -> list[dict]:
    """Return one entry per state. A state is two letters or "unknown", so at most 677 rows are collected."""
    summary = df.groupBy("state").agg(
        F.count("*").alias("n_rows"),
        format_date(F.min("dataInscricao")).alias("first_applied"),
        format_date(F.max("dataInscricao")).alias("last_applied"),
    )
    return [row.asDict() for row in sorted(summary.collect())]


def publish_by_state(applicants: DataFrame, publication: Publication) -> DataFrame:
    """Publish one ``state=XX`` partition per state along with a manifest, and return the manifest.

    The files are read back and validated against the manifest before they replace the previous version.
    ``applicants`` is scanned twice, so it should be materialized.
    """
    df = applicants.withColumn(
        "state",
        F.when(matches("uf", "[A-Za-z]{2}"), F.upper("uf")).otherwise("unknown"),
    )
    manifest = _build_manifest(df)

    def write_and_verify(version_dir: Location) -> None:
        # Rebalancing writes one file for a small state while still splitting a large state across tasks.
        upload_csv(df.hint("rebalance", "state"), version_dir, partition_by=["state"])
        if _build_manifest(read_written_csv(version_dir, df.schema)) != manifest:
            raise RuntimeError(
                f"the files in {version_dir.uri} disagree with their manifest and were not published"
            )
        (version_dir / MANIFEST).create(json.dumps(manifest).encode())

    publication.publish(write_and_verify)
    return create_small_dataframe(
        applicants.sparkSession,
        (publication.current / MANIFEST).read_json(),
        _MANIFEST_SCHEMA,
    )


def publish_applicant_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned applicants as CSV partitioned by state, and return the manifest."""
    applicants = materialize(get_valid_applicants(*read_exports(spark, data_dir)))
    return publish_by_state(
        applicants, Publication(new_scratch_location(spark, "extracts"))
    )
