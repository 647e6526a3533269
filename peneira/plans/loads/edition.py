"""Publish the six cleaned tables atomically, so readers never see a mix of tables from different days."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from peneira.functions.expressions import column
from peneira.functions.missing import empty_to_null
from peneira.operators.columns import apply_to_columns, text_columns, union_by_name
from peneira.plans.loads.daily import build_loads_from_folder
from peneira.plans.loads.runner import LOADED, Load
from peneira.session import run_concurrently
from peneira.sinks.csv_files import Publication, read_written_csv, upload_csv
from peneira.sinks.destination import Destination
from peneira.sinks.target import read_parquet_folders
from peneira.storage import Location
from peneira.workspace import new_scratch_location


def publish_edition(loads: Sequence[Load], publication: Publication) -> None:
    """Run the loads and publish their tables as a single version, with one directory per job.

    A job whose source is empty or missing reuses its table from the previous version, or an empty one if none exists.
    """
    spark = publication.location.spark
    previous_dir = publication.current if publication.exists() else None

    def write_table(version_dir: Location, load: Load) -> None:
        destination = Destination.in_scratch(spark, load.job)
        if load.replace(destination).outcome == LOADED:
            df = destination.target.read()
        elif previous_dir and (previous_dir / load.job).exists():
            df = read_written_csv(previous_dir / load.job, load.schema)
        else:
            df = read_parquet_folders(spark, [], load.schema)
        upload_csv(
            apply_to_columns(df, empty_to_null, text_columns(df)),
            version_dir / load.job,
        )

    publication.publish(
        lambda version_dir: run_concurrently(
            spark, partial(write_table, version_dir), loads
        )
    )


def describe_edition(loads: Sequence[Load], version_dir: Location) -> DataFrame:
    """Profile a published version: row, non-null and (for strings) character counts per job and column."""

    def profile_column(field: StructField) -> Column:
        n_chars = F.coalesce(F.sum(F.length(column(field.name))), F.lit(0))
        return F.struct(
            F.lit(field.name).alias("field"),
            F.count("*").alias("n_rows"),
            F.count(column(field.name)).alias("n_filled"),
            F.when(F.lit(field.dataType == StringType()), n_chars).alias("n_chars"),
        )

    def profile_table(load: Load) -> DataFrame:
        string_schema = StructType(
            [StructField(name, StringType()) for name in load.schema.names]
        )
        stats = read_written_csv(version_dir / load.job, string_schema).agg(
            F.array(*map(profile_column, load.schema)).alias("all")
        )
        return stats.select(F.lit(load.job).alias("job"), F.inline("all"))

    return union_by_name(*map(profile_table, loads))


def publish_warehouse_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six cleaned tables as one consistent CSV version and profile the published files."""
    loads = build_loads_from_folder(spark, data_dir)
    publication = Publication(new_scratch_location(spark, "editions"))
    publish_edition(loads, publication)
    return describe_edition(loads, publication.current)
