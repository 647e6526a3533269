"""Parse and clean nested arrays and objects, stored as typed columns or as arbitrary JSON text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from peneira.functions.expressions import (
    Cleaner,
    ColumnOrName,
    as_column,
    let,
    quote_identifier,
)

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTE = '"'
_ENVELOPE_SENTINEL = "_envelope_seal"
# Delimiters built from Unicode noncharacters, which are reserved for internal use.
_NUMBER_OPENS = "\ufdd0\ufdd1"
_NUMBER_CLOSES = "\ufdd1\ufdd0"


def to_json_text(value: ColumnOrName) -> Column:
    """Serialize an array or struct to compact JSON, including null fields."""
    return F.to_json(as_column(value), {"ignoreNullFields": "false"})


def clean_elements(value: Column, data_type: DataType, clean: Cleaner) -> Column:
    """Clean a string, or each string in an array of any depth. Other types pass through."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: clean_elements(element, data_type.elementType, clean)
        )
    return clean(value) if isinstance(data_type, StringType) else value


def _string_struct_schema(keys: Iterable[str]) -> str:
    return f"struct<{','.join(f'{quote_identifier(key)}:string' for key in keys)}>"


def _encode_numbers_as_strings(document: Column) -> Column:
    """Encode JSON numbers as delimited strings so the parser does not round them to doubles."""
    next_number = rf'\G((?:[^"0-9-]++|{JSON_STRING})*+)({JSON_NUMBER})(?=\s*+[,\]}}])'
    encoded = F.regexp_replace(
        document, next_number, f'$1"{_NUMBER_OPENS}$2{_NUMBER_CLOSES}"'
    )
    return F.when(
        document.rlike(r"[:,\[]\s*+(?:-?[0-9]++[.eE]|-0)"), encoded
    ).otherwise(document)


def _restore_numbers(value: Column) -> Column:
    restored = F.regexp_replace(
        value, f'"?{_NUMBER_OPENS}({JSON_NUMBER}){_NUMBER_CLOSES}"?', "$1"
    )
    return F.when(value.contains(_NUMBER_OPENS), restored).otherwise(value)


def parse_json_object(
    document: ColumnOrName, keys: Iterable[str] | None = None
) -> Column:
    """Parse top-level values as text into a struct of ``keys``, or a map of all fields. Null if not a JSON object.

    Strings are unescaped and other values are returned as compact JSON, with numbers preserved verbatim.
    ``from_json`` alone would accept trailing text and partially parse malformed objects, so the document is
    wrapped in a two-element array whose last element must parse as a sentinel holding the document's hash.
    """
    text, keys = as_column(document), None if keys is None else list(keys)
    checksum = F.xxhash64(text).cast("string")
    envelope = F.from_json(
        F.concat(
            F.lit('{"content":['),
            _encode_numbers_as_strings(text),
            F.lit(f',{{"{_ENVELOPE_SENTINEL}":'),
            checksum,
            F.lit("}]}"),
        ),
        f"content array<{'map<string,string>' if keys is None else _string_struct_schema([*keys, _ENVELOPE_SENTINEL])}>, broken string",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "broken"},
    )

    def restore_fields(positional_fields: Column) -> Column:
        return F.struct(
            *(
                _restore_numbers(positional_fields[str(i)]).alias(key)
                for i, key in enumerate(keys)
            )
        )

    def restore_values(values: Column) -> Column:
        if keys is None:
            return F.transform_values(values, lambda _, value: _restore_numbers(value))
        # Keys may differ only in case, so access the fields by position.
        return let(
            values.cast(_string_struct_schema(map(str, range(len(keys) + 1)))),
            restore_fields,
        )

    def unwrap(parsed: Column) -> Column:
        items = parsed["content"]
        is_valid = (
            parsed["broken"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)[_ENVELOPE_SENTINEL] == checksum)
        )
        return F.when(
            is_valid & F.get(items, 0).isNotNull(), restore_values(F.get(items, 0))
        )

    return let(envelope, unwrap)


def distinct_entries(values: Column) -> Column:
    """Return a parsed object's (key, value) entries, deduplicated by key and keeping the first occurrence."""
    keys = F.map_keys(values)
    deduped = F.filter(
        F.map_entries(values),
        lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
    )
    return F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.map_entries(values)
    ).otherwise(deduped)


def mask_strings(document: ColumnOrName) -> Column:
    """Replace the content of every JSON string value with one double-quote character, leaving keys unchanged.

    After parsing, each value's first character identifies its type, which distinguishes ``"true"`` from ``true``.
    """
    prefix_pattern = rf'\G((?:[^"]++|{JSON_STRING}(?=\s*+:))*+)'
    valid_string_pattern = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    return F.regexp_replace(
        as_column(document), prefix_pattern + valid_string_pattern, r'$1"\\""'
    )


def json_value_type(masked_value: Column) -> Column:
    """Classify a value parsed from ``mask_strings`` output as string, list, object, boolean, number or null."""
    return (
        F.when(masked_value.isNull(), "null")
        .when(masked_value == _QUOTE, "string")
        .when(masked_value.startswith("["), "list")
        .when(masked_value.startswith("{"), "object")
        .when(masked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_non_string_field(document: ColumnOrName, key: str, value: Column) -> Column:
    """Check whether ``value``, the text parsed from ``key``, was a JSON array, object, number or boolean.

    The document is reparsed only for the few values that look like one of these types.
    """
    looks_like_json = value.rlike(rf"\A(?:[\[{{]|(?:true|false|{JSON_NUMBER})\z)")
    masked_value = F.from_json(mask_strings(document), _string_struct_schema([key]))[
        key
    ]
    return F.when(looks_like_json, masked_value != _QUOTE).otherwise(False)


def _unescape_json_string(token: Column) -> Column:
    return F.get(
        F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), 0
    )


def _escape_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def clean_json_strings(value: ColumnOrName, clean: Cleaner) -> Column:
    """Clean each string in a compact JSON array, including nested arrays of any depth but skipping objects.

    Returns a struct of the cleaned ``json`` (with non-ASCII characters unescaped), ``n_strings`` and ``n_changed``.
    """
    tokens = F.regexp_extract_all(
        as_column(value), F.lit(rf'{JSON_STRING}|[{{}}]|[^"{{}}]++'), 0
    )

    def build_state(
        json: Column, object_depth: Column, n_strings: Column, n_changed: Column
    ) -> Column:
        return F.struct(
            json.alias("json"),
            object_depth.alias("open"),
            n_strings.alias("n_strings"),
            n_changed.alias("n_changed"),
        )

    def process_token(acc: Column, token: Column) -> Column:
        json, object_depth = acc["json"], acc["open"]
        n_strings = acc["n_strings"]
        n_changed = acc["n_changed"]
        is_element = object_depth == 0

        def append_string(original: Column) -> Column:
            return let(
                F.when(is_element, clean(original)).otherwise(original),
                lambda cleaned: build_state(
                    F.concat(json, _escape_json_string(cleaned)),
                    object_depth,
                    n_strings + is_element.cast("int"),
                    n_changed + (~cleaned.eqNullSafe(original)).cast("int"),
                ),
            )

        next_depth = object_depth + F.when(token == "{", 1).when(
            token == "}", -1
        ).otherwise(0)
        return F.when(
            token.startswith(_QUOTE), let(_unescape_json_string(token), append_string)
        ).otherwise(
            build_state(F.concat(json, token), next_depth, n_strings, n_changed)
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(tokens, build_state(F.lit(""), zero, zero, zero), process_token)


def clean_json_field(
    document: ColumnOrName, key: str, value: Column, clean: Cleaner = as_column
) -> Column:
    """Return a field as text for loading, cleaning strings and array elements and keeping other values as JSON."""
    as_json = clean_json_strings(value, clean)["json"]
    return F.when(is_non_string_field(document, key, value), as_json).otherwise(
        clean(value)
    )
