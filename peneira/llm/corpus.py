"""Shared helpers for the corpus operators: word splitting, row keys, and materialization of intermediate results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_text, column
from peneira.session import temporary_settings
from peneira.workspace import materialize

SPACE_CHARACTERS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Normalize text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_text(text), F.lit("")))


def extract_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. A null text gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def row_key(id_column: str, text_column: str) -> Column:
    """Build the key that joins a narrow result back to its document. It is never null; only duplicate rows share it."""
    return F.struct(
        F.xxhash64(column(id_column)).alias("id_hash"),
        F.xxhash64(as_text(text_column)).alias("text_hash"),
    )


def pack_documents(
    docs: DataFrame, id_column: str, text_column: str, **extra_columns: Column
) -> DataFrame:
    """Pack each document into a ``row`` struct alongside its ``key``, to avoid collisions with internal columns."""
    columns = {
        "key": row_key(id_column, text_column),
        "row": F.struct("*"),
        **extra_columns,
    }
    return docs.select(*(value.alias(name) for name, value in columns.items()))


def null_safe_group_key(column_name: str) -> Column:
    """Wrap a column in a struct with the single field ``name``, so that joins on it are null-safe."""
    return F.struct(as_text(column_name).alias("name"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete the shuffle files of each query in the block when it ends, instead of at a later GC."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a step, keeping only its table on disk, so a pipeline needs only the space of its largest step."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)
