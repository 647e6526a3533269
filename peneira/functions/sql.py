"""DuckDB implementations of the column cleaning functions. Each function takes and returns SQL text.

They share only the word lists with the Spark expressions, so the two implementations can be cross-checked.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable

from peneira.functions.missing import MISSING_TOKENS, NOT_INFORMED, NULL_TOKENS
from peneira.functions.rules import Replacements
from peneira.functions.text import WHITE_SPACE
from peneira.functions.vocabulary import COURSE_RULES, ENCODING_REPAIRS

JOIN_WORDS = ("⟧⟦", "")

_variable_names = (f"v{number}" for number in itertools.count())
_CASED = r"\p{Ll}\p{Lu}\p{Lt}ªº"
_SLASH_DATE = r"\d{1,2}/\d{1,2}/\d{4}"
_TIME = r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"


def literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def literal_list(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def let(value: str, body: Callable[[str], str]) -> str:
    name = next(_variable_names)
    return f"list_transform([{value}], lambda {name}: {body(name)})[1]"


def token_to_null(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({literal_list(NULL_TOKENS)}) THEN {text} END"


def blank_to_null(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({literal_list(MISSING_TOKENS)}) THEN {text} END"


def strip(text: str) -> str:
    spaces = "".join(rf"\x{{{ord(character):x}}}" for character in WHITE_SPACE)
    return f"regexp_replace({text}, '^[{spaces}]+|[{spaces}]+$', '', 'g')"


def capitalize(text: str) -> str:
    return let(f"lower({text})", lambda value: f"upper({value}[1]) || {value}[2:]")


def title_case(text: str) -> str:
    tokens = f"regexp_extract_all(lower({text}), '[{_CASED}]+|[^{_CASED}]+')"
    return f"array_to_string(list_transform({tokens}, lambda piece: upper(piece[1]) || piece[2:]), '')"


def fold_case_and_accents(text: str) -> str:
    return strip(f"strip_accents(lower({text}))")


def replace_substrings(text: str, replacements: Replacements) -> str:
    steps = f"list_prepend({text}, split({literal(';'.join('='.join(pair) for pair in replacements))}, ';'))"
    return f"list_reduce({steps}, lambda done, step: replace(done, split_part(step, '=', 1), split_part(step, '=', 2)))"


def repair_mojibake(text: str) -> str:
    return replace_substrings(text, ENCODING_REPAIRS)


def repaired_title(text: str) -> str:
    return title_case(repair_mojibake(text))


def mark_words(text: str) -> str:
    """Wrap words in boundary markers so rules can match as plain text, since DuckDB has no Unicode word boundary."""
    return rf"regexp_replace({text}, '([\pL\pN_]+)', '▸⟦\1⟧', 'g')"


def marked_rule(search: str, replacement: str) -> tuple[str, str]:
    """Add word boundary markers to a rule.

    A search term ending in a non-word character matches only before a word, which ``JOIN_WORDS`` then merges
    with the replacement.
    """
    marked_search, marked_replacement = (
        re.sub(r"\w+", r"▸⟦\g<0>⟧", text)[1:] for text in (search, replacement)
    )
    return (
        marked_search if marked_search.endswith("⟧") else marked_search + "▸"
    ), marked_replacement


def replace_terms(text: str, terms: Replacements) -> str:
    steps = []
    for search, replacement in terms:
        steps += (
            [marked_rule(search, replacement)]
            if search[-1].isalpha()
            else [marked_rule(search, replacement), JOIN_WORDS]
        )
    return f"translate({replace_substrings(mark_words(text), steps)}, '▸⟦⟧', '')"


def normalize_course(text: str) -> str:
    return f"coalesce({title_case(replace_terms(f'lower({strip(text)})', COURSE_RULES))}, '{NOT_INFORMED}')"


def normalize_yes_no(text: str) -> str:
    return f"CASE lower({strip(text)}) WHEN 'sim' THEN 'Sim' WHEN 'nao' THEN 'Nao' END"


def normalize_country(text: str) -> str:
    return let(
        f"lower({strip(text)})",
        lambda name: f"""CASE WHEN contains({name}, '@') THEN 'Não informado'
            WHEN {name} IN ('brazil', 'brasilien') THEN 'Brasil' ELSE {capitalize(name)} END""",
    )


def strip_id_punctuation(text: str) -> str:
    return f"translate({text}, '.-', '')"


def zero_pad_code(text: str) -> str:
    return rf"printf('%08d', try_cast(regexp_extract({text}, '^ *(\d{{1,15}})(\.\d+)? *$', 1) AS BIGINT))"


def clean_cpf(text: str) -> str:
    return let(
        strip_id_punctuation(text),
        lambda digits: rf"""CASE WHEN regexp_full_match({digits}, '\d{{11}}')
            AND {digits} <> repeat({digits}[1], 11) THEN {digits} END""",
    )


def read_integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN try_cast({text} AS BIGINT) END"


def read_double(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def read_boolean(text: str) -> str:
    return f"""CASE WHEN lower(trim({text}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim({text}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def null_if_out_of_range(timestamp: str) -> str:
    return let(
        timestamp,
        lambda ts: f"CASE WHEN {ts}::DATE BETWEEN '1677-09-22' AND '2262-04-11' THEN {ts} END",
    )


def year_digits(text: str) -> str:
    return rf"nullif(regexp_extract({text}, '^\d\d/\d\d/(\d{{2,4}})', 1), '')"


def parse_form_year(text: str) -> str:
    return let(
        year_digits(text),
        lambda year: f"{year}::INT + CASE WHEN length({year}) > 2 THEN 0 WHEN {year} < '25' THEN 2000 ELSE 1900 END",
    )


def parse_form_date_unbounded(text: str) -> str:
    return f"try(make_date({parse_form_year(text)}, ({text})[4:5]::INT, ({text})[1:2]::INT))"


def form_date(text: str) -> str:
    return f"CASE WHEN {parse_form_year(text)} <= 2024 THEN {null_if_out_of_range(parse_form_date_unbounded(text))} END"


def parse_day_first_timestamp_unbounded(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_SLASH_DATE} +{_TIME}')
        THEN try_strptime({text}, '%d/%m/%Y %H:%M:%S') END"""


def signature_time(text: str) -> str:
    return null_if_out_of_range(
        parse_day_first_timestamp_unbounded(f"replace({text}, ',', '')")
    )


def day_first_date(text: str) -> str:
    parsed = f"try_strptime(trim({text}), '%d/%m/%Y')::DATE"
    return null_if_out_of_range(
        f"CASE WHEN regexp_full_match({text}, ' *{_SLASH_DATE} *') THEN {parsed} END"
    )


def lenient_timestamp(text: str) -> str:
    iso = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    formats = literal_list(
        f"{date_fmt}{time_fmt}"
        for date_fmt in ("%m/%d/%Y", "%d/%m/%Y")
        for time_fmt in ("", " %H:%M:%S")
    )
    parsed = let(
        f"trim({text}, ' ')",
        lambda value: f"""CASE WHEN regexp_full_match({value}, '{iso}') THEN try_cast({value}[:19] AS TIMESTAMP)
            WHEN regexp_full_match({value}, '{_SLASH_DATE}( {_TIME})?') THEN try_strptime({value}, [{formats}]) END""",
    )
    return null_if_out_of_range(parsed)


def clean_json(value: str, clean: Callable[[str], str], depth: int = 4) -> str:
    """Return a value as JSON text with its strings cleaned, recursing into arrays up to ``depth`` levels."""
    text = f"json_extract_string({value}, '$')"
    cases = f"WHEN 'VARCHAR' THEN to_json({clean(text)})::VARCHAR"
    if depth:
        item = next(_variable_names)
        items = f"list_transform(json_extract({value}, '$[*]'), lambda {item}: {clean_json(item, clean, depth - 1)})"
        cases += f" WHEN 'ARRAY' THEN '[' || array_to_string({items}, ',') || ']'"
    return (
        f"CASE json_type({value}) {cases} ELSE coalesce({value}::VARCHAR, 'null') END"
    )


def extract_json_strings(value: str, depth: int = 4) -> str:
    """Return the list of strings that ``clean_json`` visits."""
    cases = f"WHEN 'VARCHAR' THEN [json_extract_string({value}, '$')]"
    if depth:
        item = next(_variable_names)
        items = f"list_transform(json_extract({value}, '$[*]'), lambda {item}: {extract_json_strings(item, depth - 1)})"
        cases += f" WHEN 'ARRAY' THEN flatten({items})"
    return f"CASE json_type({value}) {cases} ELSE []::VARCHAR[] END"


def with_single_byte_encoding(table: str, text: str) -> str:
    """Add a ``spelling`` column encoding the text as one byte per character, as DuckDB's edit distance counts bytes."""
    return f"""
        SELECT {table}.*, translate({text}, letters, codes) AS spelling
        FROM {table}, (
            SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code), '' ORDER BY code) AS codes
            FROM (
                SELECT letter, (row_number() OVER ())::INT AS code
                FROM (SELECT DISTINCT unnest(split({text}, '')) AS letter FROM {table}) WHERE letter <> ''))"""
