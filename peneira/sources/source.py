"""Input source definitions and readers. Locations and credentials are always supplied by the caller."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peneira.operators.sizes import estimated_bytes, file_count

# The minimum split size of a file scan, and the input size below which repartitioning is not worthwhile.
_MIN_SPLIT_BYTES = 4 << 20
_SMALL_INPUT_BYTES = 64 << 10
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")

# The column where ``read_all`` puts the raw text of a CSV record with extra fields, and its rejection reason.
EXTRA_FIELDS_COLUMN = "_overlong_record"
EXTRA_FIELDS_REASON = "more fields than the header"

# Maps a file's headers to column names, so that header variants across files resolve to the same column.
ColumnNameMapper = Callable[[Sequence[str]], Sequence[str]]


class FileLayout(NamedTuple):
    """The ``columns`` shared by a group of input files. ``has_records`` is None if unknown without reading them."""

    columns: tuple[str, ...]
    n_files: int | None = None
    first_file: str | None = None
    has_records: bool | None = None

    def lacking(self, expected_columns: Iterable[str]) -> list[str]:
        return [name for name in expected_columns if name not in self.columns]

    @property
    def where(self) -> str:
        return (
            f" in {self.n_files} file(s) such as {self.first_file}"
            if self.first_file
            else ""
        )


class MissingSourceError(FileNotFoundError):
    """The input does not exist, or is a folder without data files."""


@dataclass(frozen=True)
class Source:
    """Files at one or more paths or, if ``path`` is None, a connector configured by ``format`` and ``options``."""

    path: str | list[str] | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType | str | None = None

    def only(self, files: Iterable[str]) -> Source:
        """Return a copy of this source that reads exactly ``files``, escaping any glob metacharacters."""
        return replace(
            self, path=[_GLOB_METACHARACTERS.sub(r"\\\g<0>", file) for file in files]
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Load the input with Spark's standard reader, or raise ``MissingSourceError``."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        try:
            return reader.load(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise MissingSourceError(f"nothing to read at {self.path}") from error
            raise

    def read(self, spark: SparkSession, spread: bool = False) -> DataFrame:
        """Read the full input, or raise ``MissingSourceError``.

        Set ``spread`` before expensive per-row work to repartition an input of a few small files across all
        cores. Inputs that the scan can already split are unchanged, so large inputs incur no extra shuffle.
        """
        df = self.scan(spark)
        return repartition_small_scan(df) if spread and self.path is not None else df

    def read_all(self, spark: SparkSession, spread: bool = False) -> DataFrame:
        """Like ``read``, for jobs with a quarantine: a CSV source adds ``EXTRA_FIELDS_COLUMN`` instead of failing."""
        return self.read(spark, spread)

    def read_named(
        self, spark: SparkSession, name_mapper: ColumnNameMapper
    ) -> tuple[DataFrame, list[FileLayout]]:
        """Return the ``read_all`` result with columns renamed by ``name_mapper``, and the input's file layouts."""
        df = self.read_all(spark)
        names = list(name_mapper(df.columns))
        return df if names == df.columns else df.toDF(*names), [
            FileLayout(tuple(names))
        ]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Return any other scan unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = _SMALL_INPUT_BYTES < estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    return (
        df.repartition(parallelism) if is_small and file_count(df) < parallelism else df
    )
