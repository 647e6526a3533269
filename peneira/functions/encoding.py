"""Repair mojibake: UTF-8 text that was decoded as Windows-1252, such as ``educaÃ§Ã£o``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_column, let, matches
from peneira.functions.rules import replace_substrings
from peneira.functions.vocabulary import ENCODING_REPAIRS

# Maps each Windows-1252 character that differs from Latin-1 to the Latin-1 character with the same byte value.
_CP1252_TO_LATIN_1 = {
    character: chr(byte)
    for byte in range(0x80, 0xA0)
    if (character := bytes([byte]).decode("cp1252", "ignore"))
}


def repair_mojibake(text: ColumnOrName) -> Column:
    """Repair the most common mojibake sequences with the fixed replacement list used by the load jobs."""
    return replace_substrings(text, ENCODING_REPAIRS)


def _redecode_as_utf8(text: Column) -> Column:
    """Encode the text as one byte per character and decode it as UTF-8. Return null if either step fails."""
    latin_1 = F.translate(
        text, "".join(_CP1252_TO_LATIN_1), "".join(_CP1252_TO_LATIN_1.values())
    )
    decoded = F.try_validate_utf8(F.encode(latin_1, "ISO-8859-1").cast("string"))
    return F.when(matches(text, rf"[\x00-\xff{''.join(_CP1252_TO_LATIN_1)}]*"), decoded)


def restore_encoding(text: ColumnOrName) -> Column:
    """Losslessly reverse repeated mis-decoding. Return a struct of ``text`` and the number of ``layers`` reversed.

    Each decoding pass at least halves the number of non-ASCII characters, so capping the attempts at the
    logarithm of the length does not affect the result.
    """
    text = as_column(text)

    def decode_layer(state: Column, attempt: Column) -> Column:
        def update_if_changed(decoded: Column) -> Column:
            decoded_state = F.struct(
                decoded.alias("text"), (attempt + 1).alias("layers")
            )
            return F.when(decoded != state["text"], decoded_state).otherwise(state)

        next_state = let(_redecode_as_utf8(state["text"]), update_if_changed)
        return F.when(state["layers"] == attempt, next_state).otherwise(state)

    attempts = F.sequence(F.lit(0), F.log2(F.length(text) + 1).cast("int"))
    return F.aggregate(
        attempts, F.struct(text.alias("text"), F.lit(0).alias("layers")), decode_layer
    )
