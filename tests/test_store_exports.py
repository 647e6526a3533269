"""Test single-pass parsing of Extended JSON exports on typical and edge-case documents. All documents are synthetic."""

import json
from peneira.functions.typed_json import count_typed_fields, unwrap_typed_values
from peneira.sources.documents import documents_to_table, from_json_lines
from tests.support import assert_rows, create_df, collect_rows


def test_typed_values_are_unwrapped_at_any_depth_and_counted_at_top_level(spark):
    cases = [
        ('{"a":{"$oid":"f0"},"b": { "$numberInt" : "-3" } }', '{"a":"f0","b": -3 }', 2),
        ('{"a":{"$date":"2024-03-05T14:30:00Z"}} ', '{"a":"2024-03-05T14:30:00Z"} ', 1),
        (
            '{"a":{"$oid":"f0"},"b":{"$date":{"$numberLong":"0"}}}',
            '{"a":"f0","b":"1970-01-01 00:00:00"}',
            2,
        ),
        (
            '{"a":{"$numberDouble":"NaN"},"b":{"$numberInt":"07"}}',
            '{"a":"NaN","b":"07"}',
            2,
        ),
        (
            '{"a":[{"$oid":"f0"}],"b":{"c":{"$oid":"f1"}}}',
            '{"a":["f0"],"b":{"c":"f1"}}',
            0,
        ),
        ('{"a":[[[{"$oid":"f0"}]]],"b":{"$oid":"f1"}}', '{"a":[[["f0"]]],"b":"f1"}', 1),
        ('{"a":{"$oid":{"$oid":"f0"}}}', '{"a":{"$oid":"f0"}}', 0),
        (r'{"a":"{\"$oid\":\"f0\"}"}', r'{"a":"{\"$oid\":\"f0\"}"}', 0),
        ('{"a":{"$oid":"f0"},"b":[1,]}', '{"a":"f0","b":[1,]}', None),
        ('{"a":{"$oid":"f0"},}', '{"a":"f0",}', None),
        ('[{"$oid":"f0"}]', '["f0"]', None),
        ("{}", "{}", 0),
        (":}", ":}", None),
        (None, None, None),
    ]
    input_df = create_df(spark, "text string", [case[:1] for case in cases])
    actual_df = input_df.select(
        "text",
        unwrap_typed_values("text").alias("plain"),
        count_typed_fields("text").alias("n"),
    )
    assert_rows(actual_df, cases)


def test_counting_typed_fields_preserves_field_values(spark):
    typed_values = [
        '{ "$numberDecimal" : "1.50" }',
        '{"$numberDouble": 1.50}',
        '{"$numberDouble": "NaN"}',
        '{"$date": "2024-03-05T00:00:00-03:00"}',
        '{"$date": {"$numberLong": "-1"}}',
        '{"$oid": "😀"}',
    ]
    plain_values = [
        "1.50",
        "null",
        '""',
        '[ {"$numberInt": "1"}, "é", 2.0 ]',
        '["😀"]',
        r'"{\"$oid\":\"f0\"}"',
    ]
    plain_values += [
        r'"{\u0022$oid\":\"f0\"}"',
        r'"[\"é\"]\n"',
        r'["é\n", {"$oid": "f0"}]',
    ]
    expected_counts = {
        **dict.fromkeys(typed_values, 2),
        **dict.fromkeys(plain_values, 1),
        '"x{"$numberInt":"1"}"': None,
    }
    lines_df = create_df(
        spark,
        "value string",
        [
            (f'{{"a":{value},"_id":{{"$oid":"{i}"}}}}',)
            for i, value in enumerate(expected_counts)
        ],
    )
    counted_df = documents_to_table(
        from_json_lines(lines_df, "n"), ["a"], ["a"], keep=["n"]
    )
    assert_rows(
        counted_df.drop("n"),
        collect_rows(documents_to_table(from_json_lines(lines_df), ["a"], ["a"])),
    )
    assert_rows(
        counted_df.select("_id", "n"),
        [(count and str(i), count) for i, count in enumerate(expected_counts.values())],
    )
