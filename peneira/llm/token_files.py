"""Store a corpus as one ordered stream of token ids, in entropy-coded blocks that can be decoded in parallel.

    manifest.json   the shared frequency table and each partition's start offset in the stream; written last
    blocks-*/       one file per partition, ordered by document id, with one row per rANS block (see ``rans``)

Blocks are stored in Parquet files so that Spark handles commits, input splits and data skipping. Texts are shuffled
once and tokenized once, and no task holds more than a few blocks in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peneira.functions.expressions import column
from peneira.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    get_elements_and_offsets,
    slice_by_weight,
)
from peneira.llm.corpus import eager_shuffle_cleanup, text_or_empty
from peneira.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from peneira.llm.tokenizing import encoder_for, get_vocab_size
from peneira.storage import Location
from peneira.workspace import new_scratch_location, ship_package

_MANIFEST = "manifest.json"
_BLOCK_SCHEMA = (
    "part int, offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, "
    "lengths array<bigint>, index_crc32 bigint, content binary"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Each row is an entire block, so Parquet must check the row group size after every row to keep row groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_Batches = Iterator[pa.RecordBatch]


def _index_checksum(offset: int, doc_ids: pa.Array, lengths: np.ndarray) -> int:
    return zlib.crc32(
        np.concatenate([[offset], doc_ids.fill_null(-1).to_numpy(), lengths]).astype(
            "<i8"
        )
    )


def _tokenize_into_blocks(
    tokenizer_file: str, end_id: int, id_type: str, block_bytes: int, batches: _Batches
) -> _Batches:
    """Tokenize a partition's sorted documents into blocks of uncompressed token ids, never splitting a document."""
    offset = 0
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            ids, bounds = get_elements_and_offsets(
                encoder_for(tokenizer_file).encode(
                    batch["text"][row_slice].cast(pa.string())
                )
            )
            ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
            lengths = np.diff(bounds) + 1
            doc_ids = batch["doc_id"][row_slice]
            list_offsets = np.array([0, len(lengths)])
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "first_doc_id": pa.array([pc.min(doc_ids).as_py()], pa.int64()),
                    "last_doc_id": doc_ids[-1:],
                    "doc_ids": to_list_array(doc_ids, list_offsets),
                    "lengths": to_list_array(lengths, list_offsets),
                    "index_crc32": [_index_checksum(offset, doc_ids, lengths)],
                    "content": [ids.tobytes()],
                }
            )
            offset += len(ids)


def _count_token_ids(id_type: str, size: int, batches: _Batches) -> _Batches:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        for content in batch["content"]:
            counts += np.bincount(
                np.frombuffer(content.as_buffer(), id_type), minlength=size
            )
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode_blocks(id_type: str, table: Broadcast, batches: _Batches) -> _Batches:
    for batch in batches:
        encoded = [
            encode_block(np.frombuffer(content.as_buffer(), id_type), table.value)
            for content in batch["content"]
        ]
        yield batch.drop_columns(["content"]).append_column(
            "content", pa.array(encoded, pa.binary())
        )


def _decode_documents(
    shared: Broadcast, id_range: tuple[int, int] | None, batches: _Batches
) -> _Batches:
    table, partition_offsets = shared.value
    for batch in batches:
        for block in batch.to_struct_array():
            offset = block["offset"].as_py()
            doc_ids = block["doc_ids"].values
            lengths = block["lengths"].values.to_numpy()
            if (
                _index_checksum(offset, doc_ids, lengths)
                != block["index_crc32"].as_py()
            ):
                raise CorruptBlockError(
                    "the list of a token block's documents does not match its checksum"
                )

            start, stop = 0, len(doc_ids)
            if id_range:
                non_null_doc_ids = doc_ids.drop_null().to_numpy()
                start = doc_ids.null_count + int(
                    np.searchsorted(non_null_doc_ids, id_range[0], "left")
                )
                stop = max(
                    start,
                    doc_ids.null_count
                    + int(np.searchsorted(non_null_doc_ids, id_range[1], "right")),
                )
            bounds = lengths_to_offsets(lengths)[start : stop + 1]
            ids = decode_block(
                block["content"].as_buffer(), table, int(bounds[0]), int(bounds[-1])
            )
            buffers = [
                None,
                pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": partition_offsets[block["part"].as_py()]
                    + offset
                    + bounds[:-1],
                    "n_tokens": lengths[start:stop],
                    "ids": pa.Array.from_buffers(pa.binary(), stop - start, buffers),
                }
            )


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a token stream stored in a directory accessible to all executors."""

    folder: Location

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_file: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_bytes: int = SLICE_BYTES,
    ) -> None:
        """Write the token ids of each full text, followed by ``end_id``, in ascending order of integer document id.

        A null or empty text is stored as just ``end_id``. Null document ids sort first, ties are broken by a hash of
        the text, and duplicate rows are preserved. Each block holds about ``block_bytes`` of text, or a single larger
        document. Empty input produces a valid, empty stream. Other columns are ignored.

        Raises ``FileExistsError`` if the directory already contains a stream. An interrupted write can be retried.
        """
        if (self.folder / _MANIFEST).exists():
            raise FileExistsError(f"{self.folder.uri} already holds token files")
        if end_id < 0:
            raise ValueError("end_id must not be negative")
        spark = docs_df.sparkSession
        ship_package(spark)
        vocab_size = max(get_vocab_size(tokenizer_file), end_id + 1)
        id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"

        texts_df = docs_df.select(
            column(id_column).cast("bigint").alias("doc_id"),
            text_or_empty(text_column).alias("text"),
        )
        partitioned_df = texts_df.withColumn(
            "tie", F.xxhash64("text")
        ).repartitionByRange("doc_id", "tie")
        tokenize = partial(
            _tokenize_into_blocks, tokenizer_file, end_id, id_type, block_bytes
        )
        staging = new_scratch_location(spark, "tokens")
        with eager_shuffle_cleanup(spark):
            tokenized_df = partitioned_df.sortWithinPartitions(
                "doc_id", "tie"
            ).mapInArrow(tokenize, _BLOCK_SCHEMA)
            tokenized_df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
                staging.uri, compression="zstd"
            )
        staged_df = spark.read.schema(_BLOCK_SCHEMA).parquet(staging.uri)

        # These collects are bounded: one row per vocabulary id and one row per partition.
        counts_df = staged_df.select("content").mapInArrow(
            partial(_count_token_ids, id_type, vocab_size), "id bigint, count bigint"
        )
        counts = dict(counts_df.groupBy("id").sum("count").collect())
        partition_sizes = dict(staged_df.groupBy("part").sum("n_ids").collect())
        table = FrequencyTable.from_counts(
            np.array([counts.get(token_id, 0) for token_id in range(vocab_size)])
        )
        partition_offsets = lengths_to_offsets(
            np.array(
                [
                    partition_sizes.get(i, 0)
                    for i in range(max(partition_sizes, default=0) + 1)
                ]
            )
        )

        blocks_dir = self.folder.fresh("blocks")
        encoded_df = staged_df.mapInArrow(
            partial(_encode_blocks, id_type, spark.sparkContext.broadcast(table)),
            _BLOCK_SCHEMA,
        )
        encoded_df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            blocks_dir.uri, compression="none"
        )
        manifest = {
            "blocks": blocks_dir.relative_to(self.folder),
            "end_id": end_id,
            "part_starts": partition_offsets.tolist(),
            "frequencies": table.frequencies.tolist(),
        }
        self.folder.create_json(_MANIFEST, manifest)

    def read(self, id_range: tuple[int, int] | None = None) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32).

        ``id_range`` is an inclusive range of document ids to read; blocks and checkpoint segments outside it are not
        decoded. Corrupt data raises ``CorruptBlockError`` in the task that reads it.
        """
        spark = self.folder.spark
        ship_package(spark)
        manifest = (self.folder / _MANIFEST).read_json()
        metadata_broadcast = spark.sparkContext.broadcast(
            (FrequencyTable(manifest["frequencies"]), manifest["part_starts"])
        )
        blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(
            (self.folder / manifest["blocks"]).uri
        )
        if id_range:
            blocks_df = blocks_df.where(
                (F.col("last_doc_id") >= id_range[0])
                & (F.col("first_doc_id") <= id_range[1])
            )
        return blocks_df.mapInArrow(
            partial(_decode_documents, metadata_broadcast, id_range), _DOCUMENT_SCHEMA
        )
