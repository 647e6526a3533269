"""DataFrame size estimates and related Spark settings, available without running the query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes of a splittable file that Spark assigns to one task."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def file_count(df: DataFrame) -> int:
    """Return the number of input files for ``df`` without fetching their names."""
    return len(df._jdf.inputFiles())


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and assumes filters drop no rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)
