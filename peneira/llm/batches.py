"""Helpers for processing Arrow batches of texts inside a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName
from peneira.llm.corpus import text_or_empty
from peneira.workspace import ship_package

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield size-bounded slices of ``texts``, which must not contain nulls. A text is never split."""
    for batch_slice in slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[batch_slice].cast(pa.string())


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all strings, and the offsets of each string."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_elements_and_offsets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of all lists and the offsets of each list. A null list is treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch, in order: each word's text index and its index in ``vocabulary``."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.StringArray


def split_words(texts: pa.StringArray) -> WordBatch:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    return WordBatch(
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def map_batches(
    values: Column, convert: Callable[[pa.Array], Iterator[pa.Array]], result_type: str
) -> Column:
    """Apply ``convert`` to a column as an Arrow UDF. It yields the result for each batch in one or more chunks."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in convert(batch):
                yield chunk
                # Arrow's allocator would otherwise retain a few hundred megabytes in every worker.
                pa.default_memory_pool().release_unused()

    ship_package(SparkSession.active())
    return F.arrow_udf(convert_batches, result_type)(values)


def map_texts(
    text: ColumnOrName,
    convert: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``convert`` to size-bounded slices of whole texts, treating a null text as empty."""
    return map_batches(
        text_or_empty(text),
        lambda texts: map(convert, iter_text_slices(texts, max_bytes)),
        result_type,
    )
