"""Compute the set of word n-grams (shingles) in a text as sorted hashes."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from peneira.functions.expressions import ColumnOrName
from peneira.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_texts,
    split_words,
)

# Reserve the high bits of a long so that a hash can be prefixed with a frequency class.
HASH_BITS = 57

_SHINGLE_SET_SCHEMA = (
    "struct<size: bigint, high: bigint, low: bigint, hashes: array<bigint>>"
)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 32) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> 29


def hash_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    text_indices, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]

    # Hash a sliding window starting at each word, without crossing text boundaries.
    windows = word_hashes.copy()
    for shift in range(1, width):
        np.copyto(
            windows[:-shift],
            _mix_hashes(windows[:-shift]) + word_hashes[shift:],
            where=text_indices[:-shift] == text_indices[shift:],
        )
    hashes = (_mix_hashes(windows) >> (64 - HASH_BITS)).view(np.int64)

    hash_sets = []
    for start, stop in pairwise(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))).tolist()
    ):
        sorted_hashes = np.sort(
            hashes[start : max(stop - width + 1, min(start + 1, stop))]
        )
        hash_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return hash_sets


def lowest_share(share: float, hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of a sorted set that fall in the lowest ``share`` of the hash space."""
    return hashes[: hashes.searchsorted(int(share * 2**HASH_BITS))]


def neighbour_pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash each adjacent (odd, even) pair of hashes in a set, producing about one hash per four shingles.

    These pairs never overlap, so adding or removing a shingle invalidates at most one of them.
    """
    pair_starts = np.flatnonzero(hashes[:-1] & ~hashes[1:] & 1)
    return (
        _mix_hashes(hashes[pair_starts].view(np.uint64)).view(np.int64)
        ^ hashes[pair_starts + 1]
    )


def shingle_set(
    text: ColumnOrName,
    width: int,
    transform_hashes: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Column:
    """Return a struct describing the distinct ``width``-word shingles of the full text, after ASCII lowercasing.

    ``size`` is the shingle count, and ``high`` and ``low`` form a 128-bit digest of the set. ``hashes`` is the result
    of applying ``transform_hashes`` to the sorted shingle hashes. A text with fewer than ``width`` words produces one
    shingle, and a text with no words produces none.
    """

    def build_shingle_structs(texts: pa.StringArray) -> pa.StructArray:
        hash_sets = hash_shingle_sets(texts, width)
        digests = np.frombuffer(
            b"".join(
                xxhash.xxh3_128_digest(hash_set.tobytes()) for hash_set in hash_sets
            ),
            np.int64,
        )
        transformed = list(map(transform_hashes, hash_sets))
        hashes = to_list_array(
            np.concatenate(transformed),
            lengths_to_offsets(np.array([len(values) for values in transformed])),
        )
        columns = [
            np.array([len(hash_set) for hash_set in hash_sets]),
            digests[0::2],
            digests[1::2],
            hashes,
        ]
        return pa.StructArray.from_arrays(columns, ["size", "high", "low", "hashes"])

    return map_texts(text, build_shingle_structs, _SHINGLE_SET_SCHEMA)
