"""Byte-level BPE encoding and decoding as column functions, matching the output of the ``tokenizers`` library.

Only pre-tokenization is delegated to that library, whose Unicode tables define what counts as a letter. Merges
are applied using the segment trees in ``merge_tree``. There is no shuffle, and every executor reads the
tokenizer file itself, so it must exist at the same path on all of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from peneira.functions.expressions import ColumnOrName, as_column
from peneira.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_batches,
    map_texts,
    slice_by_weight,
)
from peneira.llm.corpus import SPACE_CHARACTERS
from peneira.llm.merge_tree import MergeTable
from peneira.llm.pieces import PiecewiseEncoder

# Byte-level pre-tokenization: contractions, then letters, digits or symbols with any leading space, then whitespace.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a vocabulary; the rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The UTF-8 lead bytes of all non-ASCII whitespace.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _build_byte_alphabet() -> dict[str, int]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }


def _read_tokenizer_definition(tokenizer_file: str) -> dict:
    """Load a tokenizer file, rejecting any settings that this implementation would encode differently."""
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition


class BytePairEncoder(PiecewiseEncoder):
    def __init__(self, tokenizer_file: str, **cache_options: int) -> None:
        super().__init__(**cache_options)
        definition = _read_tokenizer_definition(tokenizer_file)
        vocab = definition["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._id_of_byte = np.zeros(256, np.int32)
        for char, byte in _build_byte_alphabet().items():
            self._id_of_byte[byte] = vocab[char]

        self._split = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        spaces = SPACE_CHARACTERS.encode()
        self._is_space = np.isin(np.arange(256), list(spaces))
        added_lead_bytes = [token.encode()[0] for token in self._added]
        self._starts_word = ~np.isin(
            np.arange(256), [*spaces, *_MULTIBYTE_SPACE_LEAD_BYTES, *added_lead_bytes]
        )

    def safe_cuts(
        self, current_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        """Find safe split points: the last whitespace before a word never merges with the preceding text."""
        space_positions = np.flatnonzero(self._is_space[current_bytes])
        return space_positions[self._starts_word[next_bytes[space_positions]]]

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        words = []
        piece_offsets = [0]
        added_ids_by_position = {}
        for piece in pieces.to_pylist():
            for part in self._around_added(piece):
                if part in self._added:
                    added_ids_by_position[len(words)] = self._added[part]
                    words.append(" ")
                else:
                    words.extend([word for word, _ in self._split(part)])
            piece_offsets.append(len(words))

        data, word_offsets = get_bytes_and_offsets(pa.array(words, pa.string()))
        symbols = self._id_of_byte[data]
        # Each added token uses a one-byte placeholder word, so nothing can merge with it.
        symbols[word_offsets[list(added_ids_by_position)]] = list(
            added_ids_by_position.values()
        )
        ids, id_offsets = self._merges.apply(symbols, word_offsets)
        return to_list_array(ids, id_offsets[piece_offsets])


class BytePairDecoder:
    def __init__(self, tokenizer_file: str) -> None:
        definition = _read_tokenizer_definition(tokenizer_file)
        alphabet = _build_byte_alphabet()
        tokens = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in definition["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(self._unknown + 1)]
        )

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.StringArray]:
        """Decode each list of ids to text, yielding size-bounded chunks."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for batch_slice in slice_by_weight(lengths, SLICE_BYTES // 4):
            ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            data, token_offsets = get_bytes_and_offsets(self._tokens.take(lookup_ids))
            offsets = token_offsets[lengths_to_offsets(lengths[batch_slice])].tolist()
            yield pa.array(
                [
                    str(data[start:stop], "utf-8", "replace")
                    for start, stop in pairwise(offsets)
                ],
                pa.string(),
            )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> BytePairEncoder:
    return BytePairEncoder(tokenizer_file)


@lru_cache(maxsize=1)
def _get_decoder(tokenizer_file: str) -> BytePairDecoder:
    return BytePairDecoder(tokenizer_file)


def encode(text: ColumnOrName, tokenizer_file: str) -> Column:
    """Encode a whole text of any length as an ``array<int>`` of token ids, empty for a null or empty text.

    No special tokens are inserted, but one that appears literally in the text gets its own id. Among pairs of equal
    rank, the leftmost is merged first. Each row is encoded independently of other rows and columns.
    """
    _read_tokenizer_definition(tokenizer_file)
    return map_texts(
        text, lambda texts: _get_encoder(tokenizer_file).encode(texts), "array<int>"
    )


def decode(ids: ColumnOrName, tokenizer_file: str) -> Column:
    """Decode an array of ids to text, including special tokens. A null or empty array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return map_batches(
        as_column(ids),
        lambda id_lists: _get_decoder(tokenizer_file).decode(id_lists),
        "string",
    )


def round_trip(text: ColumnOrName, tokenizer_file: str) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and the ``decoded`` text that ``decode`` produces from them.

    This uses one Python worker per task, whereas chaining the two functions would use two.
    """
    _read_tokenizer_definition(tokenizer_file)

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        ids = _get_encoder(tokenizer_file).encode(texts)
        decoded = pa.concat_arrays(_get_decoder(tokenizer_file).decode(ids))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return map_texts(
        text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )
