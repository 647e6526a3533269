"""TOML configuration of the CLI's sources and targets. See the README for an example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from peneira.plans.loads.daily import Warehouse
from peneira.schemas import APPLICANT_HEADERS
from peneira.sinks.connector_table import ConnectorTable
from peneira.sinks.jdbc_table import JdbcTable
from peneira.sources.csv_files import csv_source
from peneira.sources.raw_tables import COLLECTIONS, RAW_SCHEMAS, raw_source
from peneira.sources.source import Source
from peneira.storage import Location


def _expand_env_vars(value):
    """Expand ``${NAME}`` in string values, so passwords can stay out of the file. ``$$`` escapes a dollar sign."""
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value


@dataclass(frozen=True)
class Config:
    """Job settings. Sources default to the raw table of the same name in ``data_dir``; targets default to Parquet."""

    warehouse: str
    data_dir: str | None = None
    current_year: int | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    sources: Mapping[str, dict] = field(default_factory=dict, repr=False)
    targets: Mapping[str, dict] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str) -> Config:
        return cls(
            **_expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        )

    def applicant_headers(self) -> Mapping[str, str]:
        """Return the built-in export header mapping merged with any configured aliases."""
        return {**APPLICANT_HEADERS, **self.headers}

    def source(self, name: str) -> Source:
        """Resolve the source for the named raw table."""
        if name not in self.sources:
            if self.data_dir is None:
                raise ValueError(
                    f"the configuration needs either [sources.{name}] or a data_dir"
                )
            return raw_source(self.data_dir, name)
        entry = self.sources[name]
        source_format = entry.get("format", "parquet")
        options = entry.get("options", {})
        if source_format == "csv":
            return csv_source(entry["path"], **options)
        has_fixed_schema = source_format == "parquet" or name not in COLLECTIONS
        return Source(
            entry.get("path"),
            source_format,
            options,
            RAW_SCHEMAS[name] if has_fixed_schema else None,
        )

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        def build_target(entry: dict) -> JdbcTable | ConnectorTable:
            if "url" in entry:
                return JdbcTable(
                    spark, entry["url"], entry["table"], entry.get("options", {})
                )
            return ConnectorTable(spark, entry["format"], entry["options"])

        return Warehouse(
            Location(spark, self.warehouse),
            {job: build_target(entry) for job, entry in self.targets.items()},
        )
