"""K-anonymous application outcomes for sponsors: each quasi-identifier combination is shared by at least k people."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.operators.columns import union_by_name
from peneira.operators.grouping import count_rows
from peneira.operators.skew import lookup
from peneira.plans.reports.selection import read_applications
from peneira.sinks.parquet_table import ParquetTable
from peneira.workspace import materialize, new_scratch_location

log = logging.getLogger(__name__)

MIN_GROUP_SIZE = 5
GENERALIZATION_LEVELS = range(4)
QUASI_IDENTIFIERS = ("uf", "genero", "etnia", "pcd", "dataNascimento")
OUTCOMES = ("etapa", "statusInscricao", "mediaTesteLogico", "mediaTesteTecnico")


def _generalize_quasi_identifiers(level: int) -> Column:
    """Generalize the birth year to its decade at level 1, also suppress the state at level 2, and the decade at 3."""
    year = F.year("dataNascimento")
    birth_period = F.when(F.lit(level < 3), year - year % 10 if level else year).alias(
        "born"
    )
    return F.struct(
        F.when(F.lit(level < 2), F.col("uf")).alias("uf"),
        "genero",
        "etnia",
        "pcd",
        birth_period,
    )


def _count_people_per_group(df: DataFrame) -> DataFrame:
    return df.groupBy("level", "traits").agg(
        F.count_distinct("person_no").alias("n_people")
    )


def release_applications(
    applications: DataFrame, release: ParquetTable, min_people: int = MIN_GROUP_SIZE
) -> dict:
    """Overwrite ``release``, generalizing each application until ``min_people`` people share its quasi-identifiers.

    Applications below the threshold at every level are suppressed. Returns row counts per level and suppressed.
    """
    remaining_df = materialize(applications)
    level_dfs = []
    for level in GENERALIZATION_LEVELS:
        generalized_df = remaining_df.withColumns(
            {"level": F.lit(level), "traits": _generalize_quasi_identifiers(level)}
        )
        eligible_groups = materialize(
            _count_people_per_group(generalized_df).where(
                F.col("n_people") >= min_people
            )
        )
        joined_df = materialize(
            lookup(
                generalized_df,
                eligible_groups,
                ["level", "traits"],
                spread_by=["person_no"],
            )
        )
        level_dfs.append(joined_df.where("n_people is not null"))
        remaining_df = joined_df.where("n_people is null").select(*applications.columns)

    release_df = union_by_name(*level_dfs)
    if (
        not _count_people_per_group(release_df)
        .where(F.col("n_people") < min_people)
        .isEmpty()
    ):
        raise RuntimeError(
            f"a group has fewer than {min_people} people, so nothing was released"
        )
    release.replace(release_df.select("level", "traits.*", *OUTCOMES))
    counts = dict(count_rows(release.read(), ["level"]).collect())
    return {
        **{f"level_{level}": counts.get(level, 0) for level in GENERALIZATION_LEVELS},
        "withheld": remaining_df.count(),
    }


def release_deidentified_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release application outcomes without direct identifiers, generalizing quasi-identifiers to k-anonymity (k=5)."""
    release = ParquetTable(new_scratch_location(spark, "release"))
    applications = read_applications(spark, data_dir, [*QUASI_IDENTIFIERS, *OUTCOMES])
    log.info("released rows: %s", release_applications(applications, release))
    return release.read()
