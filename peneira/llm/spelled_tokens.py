"""Lossless tokenizers, whose tokens concatenate to the input bytes: byte-level BPE and SentencePiece."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from peneira.llm.pieces import PiecewiseEncoder
from peneira.llm.tokenizing import TextEncoder

# Two encoders share a process, so each gets a smaller cache than a single encoder would.
_MEMORY_BYTES = 16 << 20
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# The serialised protobuf field `normalizer_spec { add_dummy_prefix: false }`. A later field overrides an earlier one.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class LosslessEncoder(PiecewiseEncoder):
    """Encoder that adds nothing to the input and treats special tokens as plain text.

    ``spellings`` holds the bytes of each token, indexed by token id.
    """

    def __init__(self, token_bytes: list[bytes], split_mask: np.ndarray) -> None:
        super().__init__(_MEMORY_BYTES)
        self.spellings = pa.array(token_bytes, pa.binary())
        self._may_cut = split_mask.ravel()

    def safe_cuts(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return 1 + np.flatnonzero(self._may_cut[before.astype(np.uint16) << 8 | after])


class ByteLevelEncoder(LosslessEncoder):
    """Byte-level BPE encoder that splits text only at guaranteed pre-tokenizer boundaries.

    It splits between a visible ASCII character and a space or newline, and between an ASCII letter and ``.,;:!?``.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if (
            not is_plain_byte_level
            or tokenizer.normalizer
            or not all(token.special for token in added_tokens.values())
        ):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self._whole = TextEncoder(tokenizer)

        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        unicode_to_byte = dict(
            zip(
                (code for code in alphabet if code > 255),
                sorted({*range(256)} - {*alphabet}),
            )
        )
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )
        split_mask = np.zeros((256, 256), bool)
        split_mask[ord("!") : ord("~") + 1, list(b" \n")] = True
        split_mask[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
        super().__init__(
            [
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in tokens
            ],
            split_mask,
        )

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        return self._whole.encode(pieces)


class SentencePieceEncoder(LosslessEncoder):
    """SentencePiece encoder that splits before an ASCII character if no token contains it after the preceding byte."""

    def __init__(self, model_file: str) -> None:
        self._model = model = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes() + _NO_DUMMY_PREFIX
        )
        if model.normalize("  a  ") != "  a  ".replace(" ", _SPACE_MARKER):
            raise ValueError(
                f"{model_file} drops white space, so its pieces do not spell out a text"
            )

        def get_token_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )

        token_bytes = list(map(get_token_bytes, range(model.vocab_size())))
        split_mask = np.zeros((256, 256), bool)
        split_mask[:, :128] = True
        split_mask[
            [*b"".join(token[:-1] for token in token_bytes)],
            [*b"".join(token[1:] for token in token_bytes)],
        ] = False
        super().__init__(token_bytes, split_mask)

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        return pa.array(
            self._model.encode(pieces.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )


@lru_cache(maxsize=2)
def spelled_encoder(tokenizer_file: str) -> LosslessEncoder:
    """Return the encoder for a ``tokenizers`` JSON file or a SentencePiece model, cached per process."""
    return (
        ByteLevelEncoder if tokenizer_file.endswith(".json") else SentencePieceEncoder
    )(tokenizer_file)
