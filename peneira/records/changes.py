"""The student change data capture (CDC) feed. Delivery is at-least-once and unordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE = "delete"
OPERATIONS = ("insert", "update", DELETE)
STUDENT_ID = "id_estudante"
CHANGE_ORDER = ("changed_at", "change_id")


def _rejection_reason() -> Column:
    is_known_op = F.coalesce(F.col("op").isin(*OPERATIONS), F.lit(False))
    return F.when(F.col(STUDENT_ID).isNull(), "no student id").when(
        ~is_known_op, "unknown operation"
    )


def get_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that have a student ID."""
    return changes_df.where(
        F.col(STUDENT_ID).isNotNull() & F.col("op").isin(*OPERATIONS)
    )


def get_rejected_changes(changes_df: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated, in the quarantine schema."""
    annotated_df = changes_df.select(
        F.col("change_id").cast("string").alias("source_id"),
        _rejection_reason().alias("reason"),
        F.to_json(F.struct("*")).alias("record"),
    )
    return annotated_df.where("reason is not null").distinct()


def is_delete() -> Column:
    return F.col("op") == DELETE
