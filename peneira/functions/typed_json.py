"""Convert MongoDB Extended JSON typed values, such as ``{"$date": ...}``, to plain JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, as_column, let, matches
from peneira.functions.nested import (
    JSON_NUMBER,
    JSON_STRING,
    parse_json_object,
    mask_strings,
)

# Type wrappers for ObjectIds and the four numeric types. Dates are handled separately.
_WRAPPERS = "oid|numberInt|numberLong|numberDouble|numberDecimal"
# The last millisecond of the year 9999.
_MAX_MILLISECONDS = 253_402_300_799_999


def _build_wrapper_pattern(names: str, content: str) -> str:
    return rf'\{{\s*+"\$(?:{names})"\s*+:\s*+(?:{content})\s*+\}}'


_SCALAR = f"{JSON_STRING}|{JSON_NUMBER}"
_DATE = _build_wrapper_pattern(
    "date", f"{_SCALAR}|{_build_wrapper_pattern('numberLong', _SCALAR)}"
)
TYPED_VALUE = f"{_build_wrapper_pattern(_WRAPPERS, _SCALAR)}|{_DATE}"
# Typed values whose plain form can be extracted verbatim by one of three capture groups.
_VERBATIM = "|".join(
    (
        _build_wrapper_pattern("oid", r'("\w++")'),
        _build_wrapper_pattern(
            "number(?:Int|Long|Double|Decimal)", f'"({JSON_NUMBER})"'
        ),
        _build_wrapper_pattern("date", '("[0-9T:.-]++Z")'),
    )
)


def _to_utc_iso_string(date: Column) -> Column:
    """Convert epoch milliseconds or an ISO timestamp with an offset to a UTC ISO string; return null otherwise."""
    has_offset = matches(date, r"[0-9-]{10}T[0-9:.]++[+-][0-9:]++")
    timestamp = F.when(has_offset, date.try_cast("timestamp"))
    milliseconds = F.coalesce(
        F.when(matches(date, "-?[0-9]+"), date.try_cast("bigint")),
        F.unix_millis(timestamp),
    )
    valid_ms = F.when(
        milliseconds.between(-_MAX_MILLISECONDS, _MAX_MILLISECONDS), milliseconds
    )
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL '0.001' SECOND") * valid_ms
    ).cast("string")


def _unwrap_typed_value(typed_value: Column) -> Column:
    def serialize(content: Column) -> Column:
        quote = F.lit('"')
        is_date = typed_value.rlike(r'\A\{\s*"\$date')
        is_number = typed_value.rlike(r'\A\{\s*"\$number')
        text = F.when(
            is_date, F.coalesce(_to_utc_iso_string(content), content)
        ).otherwise(content)
        return F.when(is_number & matches(content, JSON_NUMBER), content).otherwise(
            F.concat(quote, text, quote)
        )

    return let(
        F.regexp_extract(
            typed_value, r'(?s)\A(?:\{\s*+"\$\w++"\s*+:\s*+)++"?+(.*?)"?[\s}]*+\z', 1
        ),
        serialize,
    )


def unwrap_typed_values(document: ColumnOrName) -> Column:
    """Replace typed values at any depth with plain JSON values, leaving the rest of the document unchanged.

    ObjectIds become strings and dates become UTC timestamp strings. Numbers become JSON numbers with the same digits,
    or strings such as ``"NaN"`` when JSON cannot represent them.
    """
    text = as_column(document)
    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?s){TYPED_VALUE}|(?:[^"{{]++|{JSON_STRING})++|.'), 0
    )
    plain_tokens = F.transform(
        tokens,
        lambda token: F.when(
            token.rlike(r"(?s)\A\{."), _unwrap_typed_value(token)
        ).otherwise(token),
    )
    # Fast path: one regex replacement handles most documents. Fall back to tokenizing only if a wrapper remains.
    next_value = rf'(?s)\G((?:[^"{{]++|{JSON_STRING}|\{{(?!\s*+"\$))*+)(?:{_VERBATIM})'
    replaced = F.regexp_replace(text, next_value, "$1$2$3$4")
    unwrapped = let(
        replaced,
        lambda result: F.when(
            result.contains('"$'), F.array_join(plain_tokens, "")
        ).otherwise(result),
    )
    return F.when(text.contains('"$'), unwrapped).otherwise(text)


def count_typed_values(fields: Column) -> Column:
    """Count the typed values in a parsed object. Its string values must not look like typed values."""
    objects = F.filter(F.map_values(fields), lambda value: value.startswith("{"))
    return F.array_size(F.filter(objects, lambda value: matches(value, TYPED_VALUE)))


def count_typed_fields(document: ColumnOrName) -> Column:
    """Count the top-level fields that hold a typed value; return null if the document is not a JSON object."""
    return count_typed_values(parse_json_object(mask_strings(document)))


def parse_typed_fields(document: ColumnOrName) -> Column:
    """Parse a document with ``parse_json_object`` if its ``_id`` is an ObjectId and its typed values are unambiguous.

    Returns null for any other input, such as when escape sequences could make a string look like a typed value.
    """
    text = as_column(document)

    def validate_fields(fields: Column) -> Column:
        has_id = matches(
            F.try_element_at(fields, F.lit("_id")),
            _build_wrapper_pattern("oid", JSON_STRING),
        )
        is_escaped = F.exists(
            F.map_values(fields),
            lambda value: value.contains("\\") & value.contains('"$'),
        )
        return F.when(has_id & ~is_escaped.eqNullSafe(True), fields)

    has_ambiguous_escapes = text.contains('\\"$') | (
        text.contains("\\u00") & text.rlike(r"\\u00[2-7]")
    )
    return F.when(~has_ambiguous_escapes, let(parse_json_object(text), validate_fields))


def unwrap_typed_fields(fields: Column) -> Column:
    """Unwrap the output of ``parse_typed_fields``. Equivalent to parsing the unwrapped document."""

    def unwrap_field(_: Column, value: Column) -> Column:
        return F.when(
            value.contains('"$'), F.btrim(unwrap_typed_values(value), F.lit('"'))
        ).otherwise(value)

    return F.transform_values(fields, unwrap_field)
