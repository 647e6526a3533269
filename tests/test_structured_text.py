"""Test parsing of JSON and CSV string columns against Python's standard parsers. Malformed inputs are synthetic."""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from peneira.functions import nested
from peneira.functions.encoding import repair_mojibake
from tests import plain_python
from tests.support import (
    assert_column_results,
    evaluate_column_function,
    create_df,
    collect_rows,
)

JSON_TYPE_NAMES = {
    str: "string",
    list: "list",
    dict: "object",
    bool: "boolean",
    int: "number",
    float: "number",
}


def _random_text(rng):
    tokens = ['"', ",", "\n", "\r\n", "\\", "{", "]", ":", " ", "a", "Ã©", "🙂"]
    return "".join(rng.choices(tokens, k=rng.randrange(5)))


def _random_value(rng, depth):
    kind = rng.randrange(6 if depth else 3)
    if kind < 3:
        return (
            _random_text(rng)
            if kind
            else rng.choice([None, True, "true", 7, "7", -1.5, "[]"])
        )
    items = [_random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return items if kind < 5 else {_random_text(rng): item for item in items}


def _repair_value(value):
    if isinstance(value, list):
        return list(map(_repair_value, value))
    return plain_python.repair(value) if isinstance(value, str) else value


def test_clean_json_field_cleans_nested_arrays_and_skips_objects(spark):
    rng = random.Random(1)
    values = [[_random_value(rng, 6)] for _ in range(300)] + [
        json.loads("[" * 200 + '"Ã©"' + "]" * 200)
    ]
    documents = [json.dumps({"key": value}) for value in values]

    def clean(document):
        return nested.clean_json_field(
            document,
            "key",
            nested.parse_json_object(document, ["key"])["key"],
            repair_mojibake,
        )

    expected = [
        json.dumps(_repair_value(value), ensure_ascii=False, separators=(",", ":"))
        for value in values
    ]
    assert evaluate_column_function(spark, clean, documents) == expected


def test_detects_json_value_types(spark):
    rng = random.Random(2)
    documents = [
        {_random_text(rng): _random_value(rng, 2) for _ in range(4)} for _ in range(300)
    ]

    def get_value_types(document):
        return F.transform_values(
            nested.parse_json_object(nested.mask_strings(document)),
            lambda _, v: nested.json_value_type(v),
        )

    expected = [
        {
            key: JSON_TYPE_NAMES.get(type(value), "null")
            for key, value in document.items()
        }
        for document in documents
    ]
    assert (
        evaluate_column_function(
            spark,
            get_value_types,
            [json.dumps(document, indent=1) for document in documents],
        )
        == expected
    )


def test_parse_json_object_returns_null_for_malformed_or_non_object_input(spark):
    valid_json = '{"a": ["x", {"b": "y\\""}], "c": 1.5}'
    malformed = [valid_json[:length] for length in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("}", "]", ",", " x", valid_json)
    ]
    malformed += [
        valid_json + '],"x":[1',
        valid_json + ',{}],"x":[1',
        '{"a": 1.5, 2: 3}',
        '{"a": 01.5}',
        '{"a": 1.}',
    ]
    other_invalid = [
        None,
        "null",
        "[]",
        "[{}]",
        "7",
        '"{}"',
        '{"a": NaN}',
        '{"a": "\t"}',
    ]
    expected = dict.fromkeys([*malformed, *other_invalid], False) | {
        valid_json: True,
        " {}\n": True,
    }
    assert_column_results(
        spark, lambda text: nested.parse_json_object(text, ["c"]).isNotNull(), expected
    )
    assert_column_results(
        spark,
        lambda text: nested.parse_json_object(nested.mask_strings(text)).isNotNull(),
        expected,
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "12345678.5",
        "0.12345678901234567890",
        "1e400",
        "-0",
        "1.10",
        "2E-3",
        "7",
    ]
    json_array = f'[{",".join(numbers)},"1.50",{{"x":1.50}}]'

    def clean(document):
        return nested.clean_json_field(
            document,
            "key",
            nested.parse_json_object(document, ["key"])["key"],
            F.reverse,
        )

    expected = {f'{{"key": {number}}}': number for number in numbers}
    assert_column_results(
        spark,
        clean,
        expected | {f'{{"key": {json_array}}}': json_array.replace('"1.50"', '"05.1"')},
    )
    assert_column_results(
        spark, lambda document: nested.parse_json_object(document)["key"], expected
    )


def test_distinct_entries_deduplicates_keys(spark):
    entries = evaluate_column_function(
        spark,
        lambda text: nested.distinct_entries(nested.parse_json_object(text)),
        ['{"a":1,"b":2,"a":3}'],
    )
    assert entries == [[("a", "1"), ("b", "2")]]


def test_array_columns_are_cleaned_at_any_depth(spark):
    arrays_df = create_df(
        spark,
        "words array<array<string>>, numbers array<int>",
        [([["saÃºde", None], None, []], [1])],
    )
    cleaned_cols = [
        nested.clean_elements(F.col(field.name), field.dataType, repair_mojibake)
        for field in arrays_df.schema
    ]
    assert collect_rows(arrays_df.select(*cleaned_cols).toDF(*arrays_df.columns)) == [
        ((("saúde", None), None, ()), (1,))
    ]
