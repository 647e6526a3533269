"""Encode batches of texts with any tokenizer file supported by the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from peneira.llm.corpus import SPACE_CHARACTERS
from peneira.llm.pieces import PiecewiseEncoder

# Normalizers and split pattern of an uncased word tokenizer. It keeps contractions, letters, single digits and symbols.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_TEXTS_PER_CALL = 256


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE, _IS_LETTER, _IS_STOP = map(
    _byte_mask, (SPACE_CHARACTERS, string.ascii_letters, ".,;:!?")
)


class TextEncoder:
    """Encoder that passes full texts to the tokenizer in batches."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        batches = (
            texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))


class WordEncoder(PiecewiseEncoder):
    """Encoder that tokenizes each distinct word only once, for tokenizers that discard whitespace and case."""

    def __init__(self, tokenizer: Tokenizer, **cache_options: int) -> None:
        super().__init__(**cache_options)
        self._whole = TextEncoder(tokenizer)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        config = json.loads(tokenizer.to_str())
        first_step, *remaining_steps = (config["pre_tokenizer"] or {}).get(
            "pretokenizers"
        ) or [None]
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and first_step == _WORD_SPLIT
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and not config["model"].get("dropout")
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"])
                for token in config["added_tokens"]
            )
        )

    def safe_cuts(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return the safe split positions: before whitespace, and between a letter and a punctuation mark."""
        candidates = np.flatnonzero(after < ord("A"))
        return (
            1
            + candidates[
                _IS_SPACE[after[candidates]]
                | _IS_STOP[after[candidates]] & _IS_LETTER[before[candidates]]
            ]
        )

    def simplified(self, pieces: pa.StringArray) -> pa.StringArray:
        # Only lowercase ASCII words: lowercasing other text before NFC could change how letters and accents compose.
        trimmed = pc.ascii_ltrim_whitespace(pieces)
        return pc.if_else(pc.ascii_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed)

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        return self._whole.encode(pieces)


def get_vocab_size(tokenizer_file: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> TextEncoder | WordEncoder:
    """Return the encoder for a tokenizer file, cached per process. It never truncates, pads or adds special tokens."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer)
        if WordEncoder.suits(tokenizer)
        else TextEncoder(tokenizer)
    )
