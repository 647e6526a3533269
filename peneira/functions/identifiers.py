"""Clean and validate Brazilian tax ids (CPF), postal codes (CEP) and email addresses."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_column, matches
from peneira.functions.text import remove_literal

POSTAL_CODE_LENGTH = 8


def strip_id_punctuation(text: ColumnOrName) -> Column:
    """Remove only dots and hyphens."""
    return remove_literal(remove_literal(text, "."), "-")


def zero_pad_code(text: ColumnOrName, width: int = POSTAL_CODE_LENGTH) -> Column:
    """Zero-pad a code that a spreadsheet converted to a number: ``1310100.0`` becomes ``01310100``.

    Longer codes are never truncated. Non-numeric text, including hyphenated codes, returns null.
    """
    digits = F.regexp_substr(
        F.trim(as_column(text)), F.lit(r"\A[0-9]{1,15}(?=(?:\.[0-9]+)?\z)")
    )
    return F.regexp_replace(
        F.concat(F.lit("0" * width), digits), rf"\A0+(?=[0-9]{{{width}}})", ""
    )


def person_number(tax_id: ColumnOrName) -> Column:
    """Return the 11 digits of a CPF, or null if it is malformed or a placeholder of one repeated digit."""
    return F.regexp_substr(
        strip_id_punctuation(tax_id), F.lit(r"\A(?!(.)\1{10})[0-9]{11}\z")
    )


def has_valid_check_digits(digits: ColumnOrName) -> Column:
    """Check whether the last two digits of an 11-digit CPF are valid modulo 11 check digits."""
    values = [
        F.ascii(F.substring(as_column(digits), position, 1)) - ord("0")
        for position in range(1, 12)
    ]

    def is_valid_check_digit(length: int) -> Column:
        weighted_sum = reduce(
            add,
            (
                value * (length + 1 - index)
                for index, value in enumerate(values[:length])
            ),
        )
        return weighted_sum * 10 % 11 % 10 == values[length]

    return is_valid_check_digit(9) & is_valid_check_digit(10)


def tax_id_verdict(digits: ColumnOrName) -> Column:
    """Return the validation status of an unpunctuated CPF: missing, malformed, placeholder, bad_check or valid."""
    return (
        F.when(as_column(digits).isNull(), "missing")
        .when(~matches(digits, "[0-9]{11}"), "malformed")
        .when(matches(digits, r"(.)\1*"), "placeholder")
        .when(has_valid_check_digits(digits), "valid")
        .otherwise("bad_check")
    )


def email_address(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address. Return null if the text has no ``@``."""
    text = as_column(text)
    return F.when(text.contains("@"), F.lower(F.trim(text)))
