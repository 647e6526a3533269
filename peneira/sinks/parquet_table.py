"""A Parquet table with atomic commits on any Hadoop file system.

Spark's built-in overwrite deletes the old files first, so a failed load would lose the table, and a retried
append would duplicate rows. Here every write goes to a new folder under ``data/`` and is committed only when
a small JSON file under ``versions/`` lists that folder. Writes never delete data: earlier versions stay
readable until the storage retention policy removes the folders that ``current_folders`` no longer lists.

A table supports a single writer and any number of concurrent readers. ``table.replace(table.read())`` compacts it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from peneira.functions.expressions import ColumnOrName, as_text
from peneira.sinks.target import (
    Batch,
    Rows,
    MaterializedRows,
    as_data_frame,
    read_parquet_folders,
)
from peneira.storage import Location

_PARTITION_COLUMN = "table_part"
_LAST_SEEN_VERSIONS: dict[str, int] = {}


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    index: dict[str, dict] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.writer, -1) >= batch.number
        )


@dataclass(frozen=True)
class ParquetTable:
    """A versioned table in a folder. Writes with a ``Batch`` are idempotent: a committed batch is skipped."""

    location: Location

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._latest().number

    def exists(self) -> bool:
        return self.version() > 0

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._latest().holds(batch)

    def current_folders(self) -> list[str]:
        """Return the Parquet folders or individual files in the current version, for external readers."""
        return [
            (self.location / folder).uri for folder in self._latest().parts.values()
        ]

    def part_names(self) -> list[str]:
        return list(self._latest().parts)

    def index(self) -> dict[str, dict | None]:
        """Return each part's index entry as recorded by ``swap_files``, or None if it has none."""
        version = self._latest()
        return {name: version.index.get(name) for name in version.parts}

    def new_folder(self) -> Location:
        """Return an unused data folder. Its contents are not part of the table until they are committed."""
        return (self.location / "data").fresh("rows")

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only the named ``parts``. Later writes do not affect the result."""
        version = self._latest()
        if version.schema is None:
            raise FileNotFoundError(f"no table was written at {self.location.uri}")
        names = version.parts if parts is None else version.parts.keys() & parts
        folders = [(self.location / version.parts[name]).uri for name in names]
        return read_parquet_folders(
            self.location.spark, folders, StructType.fromJson(version.schema)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Version(), schema, {}, None)

    def replace(self, rows: Rows, batch: Batch | None = None) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        version = self._latest()
        if not version.holds(batch):
            self._commit(
                version,
                rows.schema,
                {f"write-{version.number + 1}": self._store(rows)},
                batch,
            )

    def append(self, rows: Rows, batch: Batch | None = None) -> None:
        """Append rows. New columns are merged into the schema and read as null for existing rows."""
        version = self._latest()
        if not version.holds(batch):
            schema = _widened(version, rows.schema)
            self._commit(
                version,
                schema,
                {**version.parts, f"write-{version.number + 1}": self._store(rows)},
                batch,
            )

    def replace_parts(
        self,
        df: DataFrame,
        partition_by: ColumnOrName,
        names: Iterable[str],
        batch: Batch | None = None,
    ) -> None:
        """Atomically overwrite the partitions in ``names``, such as days, leaving the others untouched.

        ``partition_by`` assigns each row to a partition. Partition names must be valid folder names.
        """
        version = self._latest()
        if version.holds(batch):
            return
        schema = _widened(version, df.schema)
        folder = self.new_folder()
        # Rebalancing writes a small partition as one file while still splitting a large one across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, as_text(partition_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder.uri)
        new_parts = {
            name.partition("=")[2]: (folder / name).relative_to(self.location)
            for name in folder.names()
        }
        self._commit(
            version,
            schema,
            {**version.parts, **dict.fromkeys(names), **new_parts},
            batch,
        )

    def swap_files(
        self,
        names: Iterable[str],
        folder: Location,
        files: Mapping[str, dict],
        schema: StructType,
        batch: Batch | None,
    ) -> None:
        """Replace the parts in ``names`` with ``files`` from a ``new_folder``, each as a part with an index entry."""
        version = self._latest()
        if not version.holds(batch):
            new_parts = {
                name: (folder / name).relative_to(self.location) for name in files
            }
            parts = {**version.parts, **dict.fromkeys(names), **new_parts}
            self._commit(
                replace(version, index={**version.index, **files}),
                _widened(version, schema),
                parts,
                batch,
            )

    def discard_superseded(self) -> list[Location]:
        """Delete unreferenced folders written by this process, and return those left by other processes."""
        data_dir = self.location / "data"
        in_use = {folder.split("/")[1] for folder in self._latest().parts.values()}
        return [
            data_dir / name
            for name in data_dir.names()
            if name not in in_use and not (data_dir / name).discard()
        ]

    def _store(self, rows: Rows) -> str | None:
        """Write ``rows`` and return their table-relative folder. Rows staged inside the table are reused in place."""
        if isinstance(rows, MaterializedRows):
            if not rows.n_rows:
                return None
            if relative_path := rows.folder.relative_to(self.location):
                return relative_path
        folder = self.new_folder()
        as_data_frame(rows).write.parquet(folder.uri)
        return folder.relative_to(self.location)

    def _commit(
        self,
        previous: _Version,
        schema: StructType,
        parts: dict[str, str | None],
        batch: Batch | None,
    ) -> None:
        version = _Version(
            number=previous.number + 1,
            schema=schema.jsonValue(),
            parts={name: folder for name, folder in parts.items() if folder},
            last_batches={**previous.last_batches, **dict([batch] if batch else [])},
            index={
                name: entry for name, entry in previous.index.items() if parts.get(name)
            },
        )
        (self.location / "versions").create_json(
            _version_file_name(version.number), asdict(version)
        )

    def _latest(self) -> _Version:
        """Load the latest version. Numbers are contiguous, so after one listing it is enough to probe for the next."""
        versions_dir = self.location / "versions"
        number = _LAST_SEEN_VERSIONS.get(versions_dir.uri)
        if number is None or not (versions_dir / _version_file_name(number)).exists():
            number = int(
                (versions_dir.last_name("*.json") or "0").removesuffix(".json")
            )
        while (versions_dir / _version_file_name(number + 1)).exists():
            number += 1
        _LAST_SEEN_VERSIONS[versions_dir.uri] = number
        return (
            _Version(**(versions_dir / _version_file_name(number)).read_json())
            if number
            else _Version()
        )


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _widened(version: _Version, incoming_schema: StructType) -> StructType:
    schema = StructType.fromJson(version.schema) if version.schema else StructType()
    types = {column.name: column.dataType.simpleString() for column in schema}
    for column in incoming_schema:
        if (
            column.name in types
            and column.dataType.simpleString() != types[column.name]
        ):
            raise TypeError(f"column {column.name} must stay {types[column.name]}")
    return StructType(
        [*schema, *(column for column in incoming_schema if column.name not in types)]
    )
