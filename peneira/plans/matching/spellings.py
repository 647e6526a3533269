"""Fuzzy matching of city and person names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.text import fold
from peneira.operators.components import connected_components
from peneira.operators.grouping import count_rows, most_frequent
from peneira.operators.similarity import fuzzy_self_join
from peneira.operators.skew import lookup
from peneira.records.applicants import get_valid_applicants
from peneira.sources.raw_tables import read_exports
from peneira.workspace import materialize

# For shorter city names, an edit distance of 1 is more likely a different city than a typo.
MIN_CITY_LENGTH = 6
MAX_NAME_DISTANCE = 2


def cluster_spellings(df: DataFrame, name_col: str) -> DataFrame:
    """Cluster spellings in ``name_col`` transitively at edit distance 1 and map each to its cluster's most frequent."""
    spellings = materialize(
        count_rows(df, [name_col]).withColumn("node", fold(name_col))
    ).dropna()
    normalized = (
        spellings.select("node").where(F.length("node") >= MIN_CITY_LENGTH).distinct()
    )
    components = connected_components(
        fuzzy_self_join(normalized, "node", 1).select("left.node", "right.node")
    )

    with_components = lookup(spellings, components, ["node"], spread_by=[name_col])
    clustered = materialize(
        with_components.select(
            name_col, "n_rows", F.coalesce("component", "node").alias("cluster")
        )
    )
    clusters = clustered.groupBy("cluster").agg(
        most_frequent(name_col, "n_rows").alias("standard"),
        F.count("*").alias("n_spellings"),
    )
    return lookup(clustered, clusters, ["cluster"], spread_by=[name_col]).drop(
        "cluster"
    )


def cluster_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spellings of each city and use the most frequent as its canonical spelling."""
    return cluster_spellings(
        get_valid_applicants(*read_exports(spark, data_dir), ["cidade"]), "cidade"
    )


def find_similar_names(
    df: DataFrame, name_col: str, within: str, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Return pairs of distinct names per ``within`` value at most ``max_distance`` edits apart once normalized."""
    people = materialize(
        df.select(within, name_col).distinct().withColumn("folded", fold(name_col))
    ).dropna()
    left, right = F.col("left"), F.col("right")
    return fuzzy_self_join(people, "folded", max_distance, within=[within]).select(
        left[within].alias(within),
        F.least(left[name_col], right[name_col]).alias("name_a"),
        F.greatest(left[name_col], right[name_col]).alias("name_b"),
        "distance",
    )


def similar_applicant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate applicants with the same birth date and similar names."""
    applicants = get_valid_applicants(
        *read_exports(spark, data_dir), ["dataNascimento", "nome2"]
    )
    return find_similar_names(applicants, "nome2", within="dataNascimento")
