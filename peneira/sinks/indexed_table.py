"""A table of sorted files with a key index, so that key lookups and updates can skip most files."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from peneira.functions.expressions import column, collection_literal
from peneira.operators.columns import add_null_column, create_small_dataframe
from peneira.operators.ordered import OrderedGroups, total_before
from peneira.operators.skew import join_null_safe, lookup
from peneira.sinks.key_filters import blocks_for, passing_files, write_filters
from peneira.sinks.parquet_table import ParquetTable
from peneira.sinks.target import Batch, read_parquet_folders
from peneira.storage import Location
from peneira.workspace import materialize

# Target file size on storage. Updating a single row rewrites its whole file, so this is also the cost of an update.
FILE_BYTES_SETTING = "spark.peneira.fileBytes"
DEFAULT_FILE_BYTES = 64 << 20
# ``tidy`` merges files under half the target size once there are more than this many.
MAX_SMALL_FILES = 24
# Files with fewer rows get no Bloom filter, since scanning their keys is cheaper than probing one.
MIN_FILTERED_ROWS = 50_000

FILE_COLUMN = "_file"

CommitCallback = Callable[[Batch | None], None]


class FileEntry(NamedTuple):
    """Index statistics for one file. ``least`` and ``greatest`` ignore nulls; only ``compact`` sets ``number``.

    The optional Bloom filter has ``n_blocks`` blocks, is stored in the ``filters`` folder and covers the
    ``filtered`` columns.
    """

    n_rows: int
    n_bytes: int
    least: str | int | None
    greatest: str | int | None
    has_null: bool
    number: int | None = None
    n_blocks: int = 0
    filters: str | None = None
    filtered: Sequence[str] = ()


def _bisect_right(value: Column, sorted_values: Sequence, data_type: str) -> Column:
    """Count the ``sorted_values`` that are less than or equal to ``value``, using binary search."""
    constants = collection_literal(list(sorted_values), f"array<{data_type}>")
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(constants, rank + step) <= value, rank + step
        ).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)


def _to_comparable(df: DataFrame, name: str) -> Column | None:
    """Normalize a column so that it keeps its ordering in JSON and Python, and equal values hash identically.

    Return None if the column's type is unsupported.
    """
    data_type = df.schema[name].dataType
    if data_type == StringType():
        return F.make_valid_utf8(column(name))
    return column(name).cast("bigint") if isinstance(data_type, IntegralType) else None


def _key_hash(df: DataFrame, names: Sequence[str]) -> Column:
    values = (_to_comparable(df, name) for name in names)
    return F.xxhash64(
        F.lit(len(names)), *(value for value in values if value is not None)
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes, both independent of row order and file layout."""
    cols = list(map(column, df.columns))
    return tuple(
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64(*cols, *map(F.isnull, cols)).cast("decimal(38)")),
        ).first()
    )


@dataclass(frozen=True)
class IndexedTable:
    """A ``table`` whose files are each sorted by ``order``, with a min/max index on the first sort column.

    Large files also have a Bloom filter on that column and on the full key. Only string and integer columns support
    file pruning. A frequent value may span multiple files. The index is stored in the table version, so files and
    index are committed atomically. Parts written by other means have no index entry and are never pruned until they
    are rewritten.
    """

    table: ParquetTable
    order: Sequence[str]

    def entries(self) -> dict[str, FileEntry | None]:
        """Return each part's index entry, or None if the part is unindexed or indexed on another column."""
        raw_entries = {
            name: (entry or {}).get(self.order[0])
            for name, entry in self.table.index().items()
        }
        return {
            name: entry and FileEntry(**entry) for name, entry in raw_entries.items()
        }

    def index(self) -> DataFrame:
        """Return the index entries as a DataFrame, with the file name in ``FILE_COLUMN``."""
        _, key_type = self._indexed(self.table.read(()))
        rows = [
            {FILE_COLUMN: name, **entry._asdict()}
            for name, entry in self.entries().items()
            if entry
        ]
        schema = f"{FILE_COLUMN} string, number bigint, n_rows bigint, n_bytes bigint, least {key_type}, greatest {key_type}"
        return create_small_dataframe(self.table.location.spark, rows, schema)

    def read(self, names: Collection[str]) -> DataFrame:
        """Read the given files, adding each row's file name as ``FILE_COLUMN``."""
        df = self.table.read(names)
        return (
            df.withColumn(FILE_COLUMN, F.col("_metadata.file_name"))
            if names
            else add_null_column(df, FILE_COLUMN)
        )

    def find(self, value: Any) -> DataFrame:
        """Return the rows whose indexed column equals ``value``, skipping files whose range excludes it."""

        def may_contain_value(entry: FileEntry) -> bool:
            if type(value) not in (str, int):
                return entry.has_null
            return entry.least is not None and entry.least <= value <= entry.greatest

        names = [
            name
            for name, entry in self.entries().items()
            if not entry or may_contain_value(entry)
        ]
        return self.table.read(names).where(column(self.order[0]).eqNullSafe(value))

    def covering(self, df: DataFrame, use_full_key: bool = False) -> list[str]:
        """Return the files that may contain an indexed value from ``df``, or a full key if ``use_full_key`` is set.

        No data files are opened. The min/max bounds of all files divide the key space into slots, each either a bound
        or the gap between two bounds, and only the distinct slot numbers are collected. This pass is not worth its
        cost for a single-file table. Files are pruned by range first, then by their Bloom filters.
        """
        entries = self.entries()
        if sum(map(bool, entries.values())) < 2:
            return list(entries)
        bounds = sorted(
            {
                bound
                for entry in entries.values()
                if entry
                for bound in (entry.least, entry.greatest)
            }
            - {None}
        )
        slots_df = self._slotted(
            df, bounds, self._filtered(df) if use_full_key else self.order[:1]
        )
        slots = sorted(slots_df.agg(F.collect_set("slot")).first()[0])

        candidates, files_to_probe = [], {}
        for name, entry in entries.items():
            if (
                not entry
                or slots[:1] == [-1]
                and (entry.has_null or entry.least is None)
            ):
                candidates.append(name)
            elif entry.least is not None:
                first, last = (
                    2 * bisect_left(bounds, bound) + 1
                    for bound in (entry.least, entry.greatest)
                )
                if bisect_left(slots, first) == bisect_right(slots, last):
                    continue
                if entry.filters and (
                    not use_full_key or list(entry.filtered) == self._filtered(df)
                ):
                    files_to_probe[name] = {
                        "file": name,
                        "n_blocks": entry.n_blocks,
                        "first": first,
                        "last": last,
                    }
                else:
                    candidates.append(name)
        if not files_to_probe:
            return candidates
        filter_folders = {
            self.table.location / entries[name].filters for name in files_to_probe
        }
        return candidates + sorted(
            passing_files(
                self._probes(slots_df, list(files_to_probe.values())),
                list(filter_folders),
            )
        )

    def _slotted(
        self, df: DataFrame, bounds: Sequence, hash_columns: Sequence[str]
    ) -> DataFrame:
        """Compute each row's ``slot`` among ``bounds`` (-1 for null) and the ``key_hash`` of ``hash_columns``."""
        key, key_type = self._indexed(df)
        key_hash = _key_hash(df, hash_columns).alias("key_hash")
        ranked_df = df.select(
            key.alias("key"),
            _bisect_right(key, bounds, key_type).alias("rank"),
            key_hash,
        )
        is_bound = F.get(
            collection_literal(bounds, f"array<{key_type}>"), F.col("rank") - 1
        ).eqNullSafe(F.col("key"))
        slot = F.when(F.isnull("key"), -1).otherwise(
            2 * F.col("rank") - is_bound.cast("int")
        )
        return ranked_df.select(slot.alias("slot"), "key_hash")

    @staticmethod
    def _probes(slots_df: DataFrame, files: Sequence[dict]) -> DataFrame:
        """Pair each distinct key hash with every file whose slot range, ``first`` to ``last``, includes its slot."""
        ranges_df = create_small_dataframe(
            slots_df.sparkSession,
            files,
            "file string, n_blocks bigint, first int, last int",
        )
        by_slot = ranges_df.withColumn(
            "slot", F.explode(F.sequence("first", "last"))
        ).groupBy("slot")
        slot_files_df = materialize(
            by_slot.agg(F.collect_list(F.struct("file", "n_blocks")).alias("files"))
        )
        return lookup(
            slots_df.distinct(), slot_files_df, ["slot"], ["key_hash"]
        ).select("key_hash", F.inline("files"))

    def holding(self, df: DataFrame) -> list[str]:
        """Narrow ``covering`` to files with an actual match, plus unindexed parts, scanning only the indexed column."""
        if not (names := self.covering(df)):
            return []
        join_key = self.order[:1]
        stored_keys = self.read(names).select(*join_key, FILE_COLUMN).distinct()
        lookup_keys = df.select(*join_key).distinct()
        matches = (
            join_null_safe(stored_keys, lookup_keys, join_key, "left_semi")
            .select(FILE_COLUMN)
            .distinct()
            .collect()
        )
        return [name for (name,) in matches] + self.unindexed()

    def unindexed(self) -> list[str]:
        return [name for name, entry in self.entries().items() if not entry]

    def n_files(self, n_bytes: int) -> int:
        return max(1, math.ceil(n_bytes / self._file_bytes()))

    def in_ranges(self, df: DataFrame, n_bytes: int) -> DataFrame:
        """Range-partition ``df`` into one partition per output file, given its estimated storage size ``n_bytes``."""
        return df.repartitionByRange(self.n_files(n_bytes), *map(column, self.order))

    def replace(
        self,
        names: Collection[str],
        partitioned_df: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        """Atomically replace the given files with one file per partition of ``partitioned_df``."""
        self.prepare_replace(names, partitioned_df)(batch)

    def prepare_replace(
        self, names: Collection[str], partitioned_df: DataFrame
    ) -> CommitCallback:
        """Write and index the files for a ``replace``. The table changes only when the returned callback is called."""
        folder = self._write(partitioned_df)
        return partial(
            self._commit,
            names,
            folder,
            self._describe(folder, partitioned_df),
            partitioned_df,
        )

    def tidy(self) -> None:
        """Merge small files once there are more than ``MAX_SMALL_FILES``, leaving larger files untouched."""
        min_bytes = self._file_bytes() / 2
        small_files = {
            name: entry.n_bytes
            for name, entry in self.entries().items()
            if entry and entry.n_bytes < min_bytes
        }
        if len(small_files) > MAX_SMALL_FILES:
            self.replace(
                small_files,
                self.in_ranges(self.table.read(small_files), sum(small_files.values())),
            )

    def compact(self, max_rows: int) -> list[str]:
        """Rewrite the table as numbered files of ``max_rows`` consecutive rows, and return the superseded files.

        ``order`` must be a unique key. Full rows are shuffled only once, since split points are computed from the keys
        alone. The new files are committed only if their checksum matches the old ones, which are kept for existing
        readers. This is a no-op on a compacted table if no file exceeds the limit and at most one is under half of it.
        """
        if max_rows < 1:
            raise ValueError("max_rows must be at least 1")
        entries = self.entries()
        if self._is_compact(list(entries.values()), max_rows):
            return []
        current_df = self.table.read(entries)
        sort_key = F.struct(*map(column, self.order))
        split_points = self._cuts(current_df, max_rows)
        partition_id = _bisect_right(
            sort_key,
            split_points,
            current_df.select(*map(column, self.order)).schema.simpleString(),
        )
        folder = self._write(
            current_df.repartitionById(len(split_points) + 1, partition_id), max_rows
        )
        if _compute_checksum(
            read_parquet_folders(folder.spark, [folder.uri], current_df.schema)
        ) != _compute_checksum(current_df):
            raise RuntimeError(
                f"the files in {folder.uri} differ from the table and were not put in its place"
            )

        new_entries = self._describe(folder, current_df)
        # File names start with "part-" followed by the partition ID.
        sorted_names = sorted(
            new_entries, key=lambda name: (int(name.split("-")[1]), name)
        )
        numbered_entries = {
            name: new_entries[name]._replace(number=number)
            for number, name in enumerate(sorted_names, 1)
        }
        self._commit(entries, folder, numbered_entries, current_df, None)
        return sorted(current_df.inputFiles())

    @staticmethod
    def _is_compact(entries: Sequence[FileEntry | None], max_rows: int) -> bool:
        if not all(
            entry and entry.number and entry.n_rows <= max_rows for entry in entries
        ):
            return False
        is_contiguous = max((entry.number for entry in entries), default=0) == len(
            entries
        )
        return (
            is_contiguous and sum(2 * entry.n_rows < max_rows for entry in entries) <= 1
        )

    def _cuts(self, df: DataFrame, max_rows: int) -> list[dict]:
        """Return the split points: the starting key of every output file after the first."""
        keys_df = df.select(*map(column, self.order), F.lit(0).alias("_table"))
        numbered_df = (
            OrderedGroups.of(keys_df, ["_table"], self.order)
            .with_running(_place=total_before(F.lit(1)))
            .rows
        )
        splits_df = numbered_df.where(f"_place > 0 and _place % {max_rows} = 0").select(
            "_place", F.struct(*self.order)
        )
        return [key.asDict() for _, key in sorted(splits_df.collect())]

    def _indexed(self, df: DataFrame) -> tuple[Column, str]:
        """Return the index key expression and its type. The key is null unless the column is a string or integer."""
        if (key := _to_comparable(df, self.order[0])) is None:
            return F.lit(None).cast("bigint"), "bigint"
        return key, (
            "string" if df.schema[self.order[0]].dataType == StringType() else "bigint"
        )

    def _filtered(self, df: DataFrame) -> list[str]:
        """Return the key columns whose types the Bloom filter supports."""
        types = {name: df.schema[name].dataType for name in self.order}
        return [
            name
            for name, dtype in types.items()
            if dtype == StringType() or isinstance(dtype, IntegralType)
        ]

    def _file_bytes(self) -> int:
        return int(
            self.table.location.spark.conf.get(
                FILE_BYTES_SETTING, str(DEFAULT_FILE_BYTES)
            )
        )

    def _write(self, partitioned_df: DataFrame, max_rows: int = 0) -> Location:
        folder = self.table.new_folder()
        sorted_df = partitioned_df.sortWithinPartitions(*map(column, self.order))
        sorted_df.write.option("maxRecordsPerFile", max_rows).parquet(folder.uri)
        return folder

    def _describe(self, folder: Location, like: DataFrame) -> dict[str, FileEntry]:
        key, _ = self._indexed(like)
        by_file = read_parquet_folders(folder.spark, [folder.uri], like.schema).groupBy(
            "_metadata.file_name"
        )
        stats = (
            F.count("*"),
            F.max("_metadata.file_size"),
            F.min(key),
            F.max(key),
            F.bool_or(key.isNull()),
        )
        entries = {
            name: FileEntry(*values) for name, *values in by_file.agg(*stats).collect()
        }
        large_files = {
            name: entry
            for name, entry in entries.items()
            if entry.n_rows >= MIN_FILTERED_ROWS
        }
        return (
            entries | self._with_filters(folder, large_files, like)
            if large_files
            else entries
        )

    def _with_filters(
        self, folder: Location, entries: dict[str, FileEntry], like: DataFrame
    ) -> dict[str, FileEntry]:
        """Write Bloom filters for new files to a subfolder that data readers ignore, and return the updated entries."""
        filter_columns = self._filtered(like)
        filter_folder = folder / "_index" / "filters"
        keys = {tuple(self.order[:1]), tuple(filter_columns)}
        n_blocks = {
            name: blocks_for(entry.n_rows * len(keys))
            for name, entry in entries.items()
        }
        df = read_parquet_folders(
            folder.spark, [(folder / name).uri for name in entries], like.schema
        )
        hashes = F.explode(F.array(*(_key_hash(like, names) for names in keys))).alias(
            "key_hash"
        )
        write_filters(
            df.select(F.col("_metadata.file_name").alias("file"), hashes),
            n_blocks,
            filter_folder,
        )
        filter_metadata = {
            "filters": filter_folder.relative_to(self.table.location),
            "filtered": filter_columns,
        }
        return {
            name: entry._replace(n_blocks=n_blocks[name], **filter_metadata)
            for name, entry in entries.items()
        }

    def _commit(
        self,
        names: Collection[str],
        folder: Location,
        new_entries: dict[str, FileEntry],
        like: DataFrame,
        batch: Batch | None,
    ) -> None:
        index = {
            name: {self.order[0]: entry._asdict()}
            for name, entry in new_entries.items()
        }
        self.table.swap_files(names, folder, index, like.schema, batch)
