"""A wide table with one column per document key, whose schema evolves as new keys appear."""

from __future__ import annotations

import itertools
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from peneira.functions.expressions import column
from peneira.functions.nested import parse_json_object
from peneira.operators.batches import split_into_batches
from peneira.sinks.destination import Destination
from peneira.sinks.target import Batch
from peneira.sources.documents import (
    ID_COLUMN,
    NOT_AN_OBJECT_REASON,
    PARSED_COLUMN,
    JSON_COLUMN,
    parse_documents,
)
from peneira.sources.raw_tables import read_raw
from peneira.workspace import materialize

# Warehouse column limit. A collection with more keys is using data values as keys and needs a different design.
MAX_COLUMNS = 10_000
_KEY_METADATA = "document_key"


class TooManyKeysError(ValueError):
    """Raised when a batch would widen the table beyond ``MAX_COLUMNS`` columns. None of the batch is written."""


def _unique_column_name(key: str, used_names: Collection[str]) -> str:
    """Return a warehouse-safe column name for ``key`` whose lowercase form is not in ``used_names``."""
    base_name = re.sub(r"\W", "_", key) or "_"
    candidates = itertools.chain(
        [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(name for name in candidates if name.lower() not in used_names)


@dataclass(frozen=True)
class WideTable:
    """A table with one row per document, holding ``source_id`` and each value as a string.

    Arrays and objects are stored as JSON. Each column records its original document key in its metadata.
    """

    destination: Destination

    def columns_by_key(self) -> dict[str, str]:
        """Return the current mapping of document keys to column names."""
        table = self.destination.target
        schema = table.read().schema if table.exists() else []
        return {
            field.metadata[_KEY_METADATA]: field.name
            for field in schema
            if _KEY_METADATA in field.metadata
        }

    def append(self, documents: DataFrame, batch_id: Batch) -> None:
        """Append a batch of documents. Existing rows are not rewritten when columns are added."""
        source_id = column(ID_COLUMN).alias("source_id")
        parsed = materialize(
            parse_documents(documents).select(
                source_id, JSON_COLUMN, F.map_keys(PARSED_COLUMN).alias("keys")
            )
        )
        # When keys differ only in case or punctuation, the most frequent sorts first and gets the unsuffixed name.
        key_counts = (
            parsed.select(F.explode("keys").alias("key")).groupBy("key").count()
        )
        keys = [
            key
            for key, _ in key_counts.orderBy(F.desc("count"), "key").take(MAX_COLUMNS)
        ]
        column_names = self._widened(keys)

        rows = parsed.where("keys is not null")
        if keys:
            fields = [
                StructField(
                    column_names[key], StringType(), metadata={_KEY_METADATA: key}
                )
                for key in keys
            ]
            rows = rows.select(
                "source_id",
                F.inline(
                    F.array(
                        parse_json_object(JSON_COLUMN, keys).cast(StructType(fields))
                    )
                ),
            )
            rows = rows.to(StructType([rows.schema["source_id"], *fields]))
        record = F.to_json(F.struct(JSON_COLUMN)).alias("record")
        rejects = parsed.where("keys is null").select(
            "source_id", F.lit(NOT_AN_OBJECT_REASON).alias("reason"), record
        )
        self.destination.quarantine.append(rejects, batch_id)
        self.destination.target.append(
            rows if keys else rows.select("source_id"), batch_id
        )

    def _widened(self, keys: Collection[str]) -> dict[str, str]:
        """Return the key-to-column mapping extended with any new ``keys``."""
        column_names = self.columns_by_key()
        if len(column_names.keys() | keys) >= MAX_COLUMNS:
            raise TooManyKeysError(
                f"the documents have too many different keys for a table of {MAX_COLUMNS} columns"
            )
        used_names = {name.lower() for name in ("source_id", *column_names.values())}
        for key in keys:
            if key not in column_names:
                column_names[key] = _unique_column_name(key, used_names)
                used_names.add(column_names[key].lower())
        return column_names


def documents_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the education documents in batches into a wide table that preserves every key."""
    table = WideTable(Destination.in_scratch(spark, "wide-education"))
    for batch_number, documents in enumerate(
        split_into_batches(read_raw(spark, data_dir, "education_docs"), ID_COLUMN)
    ):
        table.append(documents, Batch("backfill", batch_number))
    return table.destination.target.read()
