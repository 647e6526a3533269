"""Resolve applicant identities by transitively linking rows that share a tax ID (CPF) or email address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.functions.identifiers import email_address, person_number
from peneira.operators.columns import cleaned
from peneira.operators.components import connected_components
from peneira.operators.skew import lookup
from peneira.records.applicants import cleaned_answer, union_exports_with_source
from peneira.sources.raw_tables import read_exports
from peneira.workspace import materialize

# An email shared by more people than this is treated as a placeholder rather than a household address.
MAX_PEOPLE_PER_ADDRESS = 10
GOLDEN_RECORD_FIELDS = ("nome2", "dataNascimento", "cep", "cidade")
_ROW_KEYS = ["source", "row_no"]


def with_identity(df: DataFrame, answer_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``union_exports_with_source`` rows with ``person_no``, cleaned answers and an opaque ``identity``.

    The graph has one node per person rather than per row, so people with many rows do not cause skew.
    Each email address maps to its lowest CPF, which links everyone else using that address to that person.
    """
    contacts = df.select(
        *_ROW_KEYS,
        cleaned("cpf2", person_number, alias="person_no"),
        cleaned("email2", email_address, alias="address"),
        *map(cleaned_answer, answer_cols),
    )
    contacts = materialize(contacts)
    email_users = (
        contacts.where("address is not null").select("address", "person_no").distinct()
    )
    email_stats = email_users.groupBy("address").agg(
        F.count("person_no").alias("n_people"), F.min("person_no").alias("lowest")
    )
    anchors = email_stats.where(column("n_people") <= MAX_PEOPLE_PER_ADDRESS).select(
        "address", F.coalesce("lowest", "address").alias("anchor")
    )
    with_anchors = lookup(contacts, anchors, ["address"], spread_by=_ROW_KEYS).drop(
        "address"
    )
    with_nodes = materialize(
        with_anchors.withColumn(
            "node", F.coalesce("person_no", "anchor", F.concat_ws(":", *_ROW_KEYS))
        )
    )

    components = connected_components(with_nodes.select("node", "anchor").distinct())
    with_components = lookup(with_nodes, components, ["node"], spread_by=_ROW_KEYS)
    return with_components.select(
        *_ROW_KEYS,
        "person_no",
        *answer_cols,
        F.coalesce("component", "node").alias("identity"),
    )


def _identity_aggregates() -> list[Column]:
    """Return aggregate expressions for an identity's first row key and row count."""
    first_row = F.min(F.struct(*_ROW_KEYS))
    n_rows = F.count("*").alias("n_rows")
    return [
        first_row["source"].alias("identity_source"),
        first_row["row_no"].alias("identity_row"),
        n_rows,
    ]


def resolve_identities(df: DataFrame) -> DataFrame:
    """Map each ``union_exports_with_source`` row to its identity's first row key and row count."""
    row_identities = materialize(with_identity(df).drop("person_no"))
    identity_stats = materialize(
        row_identities.groupBy("identity").agg(*_identity_aggregates())
    )
    return lookup(
        row_identities, identity_stats, ["identity"], spread_by=_ROW_KEYS
    ).drop("identity")


def resolve_applicant_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rows of both exports into identities."""
    return resolve_identities(union_exports_with_source(*read_exports(spark, data_dir)))


def build_golden_records(df: DataFrame) -> DataFrame:
    """Build one record per identity from ``union_exports_with_source``, using each field's latest non-null value."""
    recency = F.struct("dataInscricao", *_ROW_KEYS)
    fields = ("person_no", *GOLDEN_RECORD_FIELDS)
    records = (
        with_identity(df, (*GOLDEN_RECORD_FIELDS, "dataInscricao"))
        .groupBy("identity")
        .agg(
            *_identity_aggregates(),
            *(
                F.max_by(name, F.when(column(name).isNotNull(), recency)).alias(name)
                for name in fields
            ),
            F.max("dataInscricao").alias("last_applied"),
            F.count_distinct("person_no").alias("n_person_numbers"),
        )
    )
    return records.select(
        "identity_source",
        "identity_row",
        *fields,
        "last_applied",
        "n_person_numbers",
        "n_rows",
    )


def applicant_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per applicant identity. Identities with more than one CPF should be reviewed."""
    return build_golden_records(
        union_exports_with_source(*read_exports(spark, data_dir, spread=True))
    )
