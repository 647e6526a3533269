"""Write CSV files that round-trip, and publish them at a fixed location."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peneira.functions.expressions import as_text, column
from peneira.sinks.objects import MANIFEST, read_objects, upload_lines
from peneira.sources.csv_headers import CSV_READ_OPTIONS
from peneira.sources.source import Source
from peneira.storage import Location

_FORMATS = {
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
# By default Spark would escape quotes with a backslash and trim every value.
_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 files with a header to a new folder. Nulls become empty fields and empty strings become ``""``."""
    rows.write.options(**_WRITE_OPTIONS, **_FORMATS).partitionBy(*partition_by).csv(
        folder.uri
    )


def _partition_dir(name: str) -> Column:
    """Return the Hive-style partition directory name for a column's value."""
    escaped = F.replace(
        F.url_encode(F.nullif(as_text(name), F.lit(""))), F.lit("+"), F.lit("%20")
    )
    value = F.coalesce(
        F.replace(escaped, F.lit("*"), F.lit("%2A")),
        F.lit("__HIVE_DEFAULT_PARTITION__"),
    )
    return F.concat(F.lit(f"{name}="), value, F.lit("/"))


def upload_csv(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    header: Sequence[str] | None = None,
) -> None:
    """Like ``write_csv``, but use ``upload_lines`` to avoid file renames. ``header`` overrides the column names."""
    data_columns = [name for name in rows.columns if name not in partition_by]
    header = list(header or data_columns)
    header_buffer = io.StringIO()
    csv.writer(header_buffer).writerow(header)
    line = F.to_csv(F.struct(*map(column, data_columns)), _WRITE_OPTIONS | _FORMATS)
    if len(data_columns) == 1:
        # A null in a single-column record would produce an empty line, which readers skip.
        line = F.when(column(data_columns[0]).isNull(), '""').otherwise(line)
    subfolder = (
        [F.concat(*map(_partition_dir, partition_by)).alias("subfolder")]
        if partition_by
        else []
    )
    header_line = header_buffer.getvalue().removesuffix("\r\n") + "\n"
    upload_lines(
        rows.select(line.alias("line"), *subfolder),
        folder,
        ".csv",
        header_line,
        columns=header,
    )


def read_published_header(folder: Location) -> list[str]:
    """Read the header from the manifest written by ``upload_csv``."""
    return (folder / MANIFEST).read_json()["columns"]


def read_written_csv(folder: Location, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` or ``upload_csv``. Empty strings are read as null."""
    if (folder / MANIFEST).exists():
        return read_objects(folder, "csv", schema, CSV_READ_OPTIONS | _FORMATS)
    return Source(folder.uri, "csv", CSV_READ_OPTIONS | _FORMATS, schema).read(
        folder.spark
    )


@dataclass(frozen=True)
class Publication:
    """Files published atomically for external readers, even on storage that does not support renames.

    Each version is uploaded to its own folder, ``<location>/editions/<name>``, and no file is ever moved. It is
    committed by atomically creating the empty marker file ``<location>/published/<name>``. Readers pick the
    highest name in ``published`` and read the files listed in that version's ``_objects.json`` manifest.
    Concurrent publishers are not supported.
    """

    location: Location

    @property
    def current(self) -> Location:
        """The folder of the latest committed version."""
        if name := (self.location / "published").last_name("[0-9]*"):
            return self.location / "editions" / name
        raise FileNotFoundError(f"nothing was published at {self.location.uri}")

    def exists(self) -> bool:
        return bool((self.location / "published").last_name("[0-9]*"))

    def publish(self, write_files: Callable[[Location], None]) -> None:
        """Call ``write_files`` on a new folder and, if it succeeds, commit that folder as the current version.

        Any ``stale_editions`` written by this process are deleted afterwards.
        """
        versions_dir = self.location / "editions"
        markers_dir = self.location / "published"
        latest_version = int((markers_dir.last_name("[0-9]*") or "0").partition("-")[0])
        new_version_dir = versions_dir.fresh(f"{latest_version + 1:010d}")
        write_files(new_version_dir)
        (markers_dir / new_version_dir.relative_to(versions_dir)).create(b"")
        for stale_dir in self.stale_editions():
            stale_dir.discard()

    def publish_csv(self, rows: DataFrame) -> None:
        """Publish ``rows`` as CSV in a new version."""
        self.publish(lambda version_dir: upload_csv(rows, version_dir))

    def stale_editions(self) -> list[Location]:
        """Return all versions except the last two committed ones, as a reader may still be using the previous one."""
        versions_dir = self.location / "editions"
        retained_names = (self.location / "published").names()[-2:]
        return [
            versions_dir / name
            for name in versions_dir.names()
            if name not in retained_names
        ]
