"""Unicode-aware normalization of case, whitespace and accents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_column

WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_CASED = r"a-z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_BREAK = "\x01"


def lower_case(text: ColumnOrName) -> Column:
    return F.lower(as_column(text))


def upper_case(text: ColumnOrName) -> Column:
    return F.upper(as_column(text))


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` alone leaves tabs and non-breaking spaces."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every letter that does not follow a cased letter: ``d'oeste 3a`` becomes ``D'Oeste 3A``.

    ``initcap`` splits words only on spaces, so a marker and a space are temporarily inserted at all other word
    starts. Marker characters already in the input get the same suffix, so they are preserved.
    """
    word_start = f"[^ {_CASED}](?:(?=[{_CASED}])|(?<={_WORD_BREAK}))"
    spaced = F.regexp_replace(lower_case(text), word_start, f"$0{_WORD_BREAK} ")
    return remove_literal(F.initcap(spaced), f"{_WORD_BREAK} ")


def capitalize(text: ColumnOrName) -> Column:
    """Capitalize the first character and lowercase the rest."""
    lowered = lower_case(text)
    return F.concat(F.initcap(F.substring(lowered, 1, 1)), F.substr(lowered, F.lit(2)))


def remove_literal(text: ColumnOrName, unwanted: str) -> Column:
    """Remove every occurrence of ``unwanted``."""
    return F.replace(as_column(text), F.lit(unwanted))


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing it and stripping accents and surrounding whitespace.

    Spark has no Unicode normalization, so that step runs as a vectorized Arrow UDF.
    """

    @F.arrow_udf("string")
    def decompose(batch: pa.Array) -> pa.Array:
        return pc.utf8_normalize(batch, "NFD")

    return strip(F.regexp_replace(decompose(lower_case(text)), r"\p{M}+", ""))
