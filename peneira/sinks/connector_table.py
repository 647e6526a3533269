"""A warehouse table accessed through a Spark connector that the caller provides on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from peneira.sinks.target import Rows, as_data_frame


@dataclass(frozen=True)
class ConnectorTable:
    """A connector-backed table, for example ``ConnectorTable(spark, "bigquery", {"table": ...})``.

    Load jobs write to it only after all rows have been validated and staged. Whether the overwrite itself
    is atomic depends on the connector.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if "path" in map(str.lower, self.options):
            raise ValueError(
                "overwriting files in place is not safe; use ParquetTable or Publication"
            )

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()

    def replace(self, rows: Rows) -> None:
        as_data_frame(rows).write.format(self.format).options(**self.options).mode(
            "overwrite"
        ).save()
