"""Tokenize texts piece by piece with a cache, so a task does not re-encode repeated words."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peneira.llm.batches import to_list_array, get_bytes_and_offsets

CACHE_BYTES = 48 << 20


class PiecewiseEncoder(ABC):
    """Splits texts at boundaries no token can span, and keeps each piece's token ids in a size-bounded cache."""

    def __init__(self, memory_bytes: int = CACHE_BYTES) -> None:
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._was_reused = np.zeros(0, bool)

    @abstractmethod
    def safe_cuts(
        self, current_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        """Given each byte of UTF-8 text and the byte after it, return the offsets before which it is safe to split."""

    @abstractmethod
    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each piece, encoded as an independent text."""

    def simplified(self, pieces: pa.StringArray) -> pa.StringArray:
        """Normalise the pieces by removing differences that the tokenizer ignores."""
        return pieces

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self.safe_cuts(data[:-1], data[1:])] = True
        # Never split before a text's last byte: its lookahead byte belongs to the next text and must not affect it.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )

        raw_pieces = pieces.dictionary_encode()
        normalised = self.simplified(raw_pieces.dictionary).dictionary_encode()
        token_ids = self._recalled(normalised.dictionary).take(
            normalised.indices.take(raw_pieces.indices)
        )
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _recalled(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        while self._pieces.nbytes + self._ids.nbytes > self._memory_bytes and len(
            self._pieces
        ):
            self._pieces, self._ids = self._pieces.filter(
                self._was_reused
            ), self._ids.filter(self._was_reused)
            self._was_reused = np.zeros(len(self._pieces), bool)

        # Build the hash table on the smaller side, the input pieces, and probe it with the cached pieces.
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._was_reused[hits] = True
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits

        if len(misses := np.flatnonzero(cache_indices < 0)):
            uncached = pieces.take(misses)
            token_ids = self.encode_pieces(uncached)
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, uncached]
            ), pa.concat_arrays([self._ids, token_ids])
            self._was_reused = np.concatenate(
                [self._was_reused, np.zeros(len(misses), bool)]
            )
        return self._ids.take(cache_indices)
