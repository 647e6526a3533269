"""Keyed pseudonymization functions implemented as built-in Spark expressions.

The secret is passed as a column built by ``hmac_key``, because a literal would leak into query plans and event logs.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from peneira.functions.expressions import let

_HMAC_BLOCK_BYTES = 64
_FEISTEL_ROUNDS = 10
# For encryption, a tax ID's nine base digits are split into a four-digit left part and a five-digit right part.
_LEFT, _RIGHT = 10**4, 10**5
_REPEATED_DIGIT_DIVISOR = 11_111_111_111


def hmac_key(spark: SparkSession, secret: bytes) -> Column:
    """Build the inner and outer padded HMAC-SHA-256 keys. Add the result as a column and pass that as ``key``."""
    key_bytes = (
        hashlib.sha256(secret).digest() if len(secret) > _HMAC_BLOCK_BYTES else secret
    )
    key = key_bytes.ljust(_HMAC_BLOCK_BYTES, b"\0")
    pads = {
        name: [bytes(byte ^ pad for byte in key)]
        for name, pad in (("inner", 0x36), ("outer", 0x5C))
    }
    return spark.createDataFrame(pa.table(pads)).select(F.struct(*pads)).scalar()


def hmac_sha256(key: Column, text: Column) -> Column:
    """Compute the HMAC-SHA-256 digest (RFC 2104) as lowercase hex."""
    inner = F.sha2(F.concat(key["inner"], text.cast("binary")), 256)
    return F.sha2(F.concat(key["outer"], F.unhex(inner)), 256)


def pseudonymize(key: Column, text: Column) -> Column:
    """Hash the trimmed, lowercased text to 32 hex digits, appending ``@example.com`` for email addresses."""
    digest = hmac_sha256(key, F.concat(F.lit("text:"), F.lower(F.trim(text))))
    return F.concat(
        F.left(digest, F.lit(32)),
        F.when(text.contains("@"), "@example.com").otherwise(""),
    )


def _integer_divide(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _compute_check_digits(base: Column) -> Column:
    """Compute the two check digits for a nine-digit tax ID base, as a single number."""
    digits = [_integer_divide(base, 10**i) % 10 for i in range(9)]
    first = sum(digit * (i + 2) for i, digit in enumerate(digits)) * 10 % 11 % 10
    return (
        first * 10
        + (first * 2 + sum(digit * (i + 3) for i, digit in enumerate(digits)))
        * 10
        % 11
        % 10
    )


def _enciphered(key: Column, number: Column) -> Column:
    """Encrypt the nine base digits with a Feistel network, preserving the check digits' offset from the valid ones."""

    def encrypt_with_offset(offset: Column) -> Column:
        def apply_round(base: Column, round_no: Column) -> Column:
            digest = hmac_sha256(
                key, F.concat_ws(":", F.lit("number"), round_no, offset, base % _RIGHT)
            )
            round_hash = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("bigint")
            return (
                base % _RIGHT * _LEFT
                + (_integer_divide(base, _RIGHT) + round_hash) % _LEFT
            )

        def append_check_digits(base: Column) -> Column:
            return base * 100 + (_compute_check_digits(base) + offset) % 100

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)),
            _integer_divide(number, 100),
            apply_round,
            append_check_digits,
        )

    return let(
        F.pmod(number - _compute_check_digits(_integer_divide(number, 100)), 100),
        encrypt_with_offset,
    )


def other_person_number(key: Column, digits: Column) -> Column:
    """Pseudonymize an 11-digit tax ID one-to-one, preserving checksum validity. Its digits must not all be equal."""

    # Cycle walking past the ten repeated-digit placeholders keeps the mapping one-to-one and takes at most ten steps.
    def cycle_walk(number: Column, step: Column) -> Column:
        return F.when(
            (step == 0) | (number % _REPEATED_DIGIT_DIVISOR == 0),
            _enciphered(key, number),
        ).otherwise(number)

    return F.lpad(
        F.aggregate(
            F.sequence(F.lit(0), F.lit(10)), digits.cast("bigint"), cycle_walk
        ).cast("string"),
        11,
        "0",
    )
