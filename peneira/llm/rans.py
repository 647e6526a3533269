"""Static, interleaved rANS codec for blocks of token ids (Duda 2013; Giesen, "Interleaved entropy coders", 2014).

The id at position ``i`` of a block belongs to lane ``i % lanes``. Each lane is a 64-bit coder state. All lanes advance
in one vectorized step and share a single stream of 32-bit words. The block layout (little-endian) is:

    header       magic, frequency table checksum, number of ids, lanes, steps between checkpoints
    checkpoints  each: word stream offset, CRC-32 of the ids up to the next checkpoint, state of every lane
    words

Decoding needs only the frequency table, and can start at any checkpoint.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 256

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIQII")
# Between steps, each state is in the range [2**31, 2**63).
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """The allocation of ``2 ** bits`` slots to token ids. An id with no slots cannot be encoded."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, "<u8")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate slots in proportion to the counts, with at least one for every id that occurs."""
        num_slots = 16 << len(counts).bit_length()
        is_present = counts > 0
        frequencies = is_present + (
            counts / max(counts.sum(), 1) * (num_slots - is_present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"),
            self.frequencies.astype(np.int64),
        )


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc", "<u4"), ("states", "<u8", (lanes,))])


def encode_block(
    ids: np.ndarray, table: FrequencyTable, steps: int = STEPS_PER_CHECKPOINT
) -> bytes:
    ids = ids.astype("<u4")
    lanes = min(MAX_LANES, 1 + len(ids) // STEPS_PER_CHECKPOINT)
    segment_size = lanes * steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
    all_states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    words, word_count = [np.zeros(0, np.uint64)], 0

    # rANS is last-in, first-out, so encode the ids in reverse order.
    for index in reversed(range(len(checkpoints))):
        segment = ids[index * segment_size : (index + 1) * segment_size]
        frequencies = table.frequencies.take(segment)
        starts = table.starts.take(segment)
        if not frequencies.all():
            raise ValueError("an id has no slot in the frequency table")
        limits = frequencies << (63 - table.bits)
        complements = (1 << table.bits) - frequencies
        for offset in reversed(range(0, len(segment), lanes)):
            step = slice(offset, offset + lanes)
            states = all_states[: len(segment) - offset]
            renorm_lanes = (states >= limits[step]).nonzero()[0]
            words.append(states[renorm_lanes])
            states[renorm_lanes] = words[-1] >> 32
            word_count += len(renorm_lanes)
            states += states // frequencies[step] * complements[step] + starts[step]
        checkpoints[index] = word_count, zlib.crc32(segment), all_states

    checkpoints["word"] = word_count - checkpoints["word"]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), lanes, steps)
    return (
        header
        + checkpoints.tobytes()
        + np.concatenate(words[::-1]).astype("<u4").tobytes()
    )


def _decode_segment(
    checkpoints: np.ndarray, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` ids starting at the first checkpoint.

    The final states must match the next checkpoint, or the encoder's initial state if there is none.
    """
    ids = np.empty(count, "<u4")
    all_states = checkpoints[0]["states"].copy()
    word_offset = int(checkpoints[0]["word"])
    lanes = len(all_states)
    slot_mask = (1 << table.bits) - 1
    for offset in range(0, count, lanes):
        states = all_states[: count - offset]
        slots = states & slot_mask
        ids[offset : offset + lanes] = step_ids = table.id_of_slot.take(
            slots.view(np.int64)
        )
        states[:] = table.frequencies.take(step_ids) * (states >> table.bits) + (
            slots - table.starts.take(step_ids)
        )
        renorm_lanes = (states < _STATE_LOWER_BOUND).nonzero()[0]
        states[renorm_lanes] = (
            states[renorm_lanes] << 32
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    expected_states = (
        checkpoints[1]["states"] if len(checkpoints) > 1 else _STATE_LOWER_BOUND
    )
    if (
        zlib.crc32(ids) != checkpoints[0]["crc"]
        or (all_states != expected_states).any()
    ):
        raise ValueError("the ids do not match their checksum")
    return ids


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return a block's ids from ``start`` to ``stop`` (exclusive), decoding only the segments that cover the range."""
    try:
        magic, table_checksum, count, lanes, steps = _HEADER.unpack_from(block)
        if (magic, table_checksum) != (_MAGIC, table.checksum):
            raise ValueError("it was not coded with this frequency table")
        segment_size, stop = lanes * steps, count if stop is None else stop
        if stop > count:
            raise ValueError(f"it holds only {count} ids")
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(lanes), -(-count // segment_size), _HEADER.size
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
        segments = [
            _decode_segment(
                checkpoints[index:],
                words,
                min(segment_size, count - index * segment_size),
                table,
            )
            for index in range(start // segment_size, -(-stop // segment_size))
        ]
    except (ValueError, ArithmeticError, struct.error) as error:
        raise CorruptBlockError(f"unreadable token block: {error}") from error
    return np.concatenate([np.zeros(0, "<u4"), *segments])[start % segment_size :][
        : stop - start
    ]
