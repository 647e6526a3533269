"""Test the text cleaners against examples and the standard library. Tax IDs and corrupted strings are synthetic."""

import unicodedata
from functools import partial

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from peneira.functions import cleaners, identifiers, missing, text, typed
from peneira.functions.encoding import repair_mojibake, restore_encoding
from peneira.functions.rules import Rule, replace_terms, trace_rules
from peneira.functions.vocabulary import (
    COURSE_ABBREVIATIONS,
    COURSE_RULES,
    COURSE_TERMS,
    ENCODING_REPAIRS,
)
from tests import plain_python
from tests.support import assert_column_results, evaluate_column_function

# Each Hypothesis example is a full column of strings, which keeps the number of Spark jobs small.
batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def text_batches(tokens):
    return st.lists(
        st.lists(st.sampled_from(list(tokens)), max_size=9).map("".join),
        min_size=150,
        max_size=150,
    )


def _folded(value):
    decomposed = unicodedata.normalize("NFD", value.lower())
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    ).strip()


@pytest.mark.parametrize(
    ("clean", "expected"),
    [
        (text.title_case, lambda value: value.lower().title()),
        (text.capitalize, lambda value: value.lower().capitalize()),
        (text.lower_case, str.lower),
        (text.upper_case, str.upper),
        (text.strip, str.strip),
        (text.fold, _folded),
    ],
    ids=lambda function: function.__name__,
)
@batch_settings
@given(texts=text_batches("aZçÃéªº3²-'._ \t\n\xa0\u2003\x1f\x01\xad\u0301ßǆﬁİж한🙂"))
def test_case_and_whitespace_handling_is_unicode_aware(spark, clean, expected, texts):
    assert evaluate_column_function(spark, clean, [*texts, None]) == [
        *map(expected, texts),
        None,
    ]


@batch_settings
@given(
    texts=text_batches(
        [term for term, _ in COURSE_RULES]
        + [" "] * 80
        + list(".-_²é\u0301") * 4
        + ["ADM", "Ti"]
    )
)
def test_term_replacement_is_ordered_and_case_insensitive(spark, texts):
    expected = [plain_python.replace_terms(value, COURSE_RULES) for value in texts]
    assert (
        evaluate_column_function(
            spark, partial(replace_terms, terms=COURSE_RULES), texts
        )
        == expected
    )


@batch_settings
@given(texts=text_batches("ÃãíÂ§©£¡ª\xadºšœ´µa "))
def test_mojibake_repairs_apply_in_order(spark, texts):
    assert evaluate_column_function(spark, repair_mojibake, texts) == list(
        map(plain_python.repair, texts)
    )


@batch_settings
@given(texts=text_batches("aÃÁÍçãé€’ 🙂\x81"))
def test_restore_encoding_reverses_multiple_layers_of_mojibake(spark, texts):
    corrupted = []
    for i, value in enumerate(texts):
        for _ in range(i % 7):
            value = plain_python.to_mojibake(value)
        corrupted.append(value)
    assert evaluate_column_function(spark, restore_encoding, corrupted) == list(
        map(plain_python.restore, corrupted)
    )


def test_vocabulary_sizes():
    assert (len(ENCODING_REPAIRS), len(COURSE_TERMS), len(COURSE_ABBREVIATIONS)) == (
        22,
        98,
        16,
    )


def test_rules_use_literal_strings_and_do_not_rescan_own_output(spark):
    rules = [
        Rule.substring("a.", r"$1\a."),
        Rule.word("(é)", "ok"),
        Rule.whole("ok", ""),
        Rule.substring("x", "x"),
    ]
    expected = {"a.ab": (r"$1\a.ab", [1]), "(É)": ("", [2, 3])} | {
        unchanged: (unchanged, []) for unchanged in ("b(é)", "ok\n", "x")
    }
    traces = evaluate_column_function(
        spark, partial(trace_rules, rules=rules), [*expected, None]
    )
    assert [(trace.text, trace.fired) for trace in traces] == [
        *expected.values(),
        (None, []),
    ]


EXAMPLES = {
    cleaners.clean_text: {
        "educaÃ§Ã£o": "Educação",
        "saÃºde": "Saúde",
        "ciÃªncia": "Ciência",
        "anÃ¡lise": "Análise",
        "gestã£o": "Gestão",
        "concluÃ\xaddo": "Concluí\xadDo",
        "SÃO PAULO": "Sío Paulo",
        "": "",
        None: "Não Informado",
    },
    cleaners.normalize_yes_no: {"\tSIM ": "Sim", "nao": "Nao", "Não": None, None: None},
    cleaners.normalize_country: {
        " BRAZIL": "Brasil",
        "Brasilien": "Brasil",
        "ESTADOS UNIDOS": "Estados unidos",
        "someone@example.com": "Não informado",
        None: None,
    },
    cleaners.normalize_course: {
        " ADMINISTRACAO ": "Administração",
        "eng mecanica": "Engenharia Mecânica",
        "gestao de rh": "Gestão De Recursos Humanos",
        "ads": "Análise E Desenvolvimento De Sistemas",
        "mec^nica": "Mecânica",
        "matéria": "Matéria",
        "mkt mkt": "Marketing Marketing",
        "contabilidade": "Ciências Contábeis",
        "ciências contábeis": "Ciências Ciências Contábeis",
        "ciencias contabeis": "Ciências Ciências Ciências Contábeis",
        "arquitetura e urbanismo": "Arquitetura E Urbanismo E Urbanismo",
        "baichareu em direito": "Bacharelem Direito",
        "adm.": "Administração.",
        "sistema da informação": "Sistemas De Informação",
        "sistema da informacao": "Sistemas Da Informação",
        None: "Não Informado",
    },
    missing.blank_to_null: {
        "undefined": None,
        "Undefined": "Undefined",
        "": None,
        "#N/A N/A": None,
        " NA": " NA",
    },
    missing.token_to_null: {"undefined": "undefined", "-1.#QNAN": None, "none": "none"},
    identifiers.strip_id_punctuation: {
        "000.111.222-33": "00011122233",
        "12.345/6": "12345/6",
    },
    identifiers.zero_pad_code: {
        "1310100": "01310100",
        " 1310100.9 ": "01310100",
        "123456789": "123456789",
        "0000000000123": "00000123",
        "0": "00000000",
        "01310-100": None,
        "1" * 16: None,
        None: None,
    },
    identifiers.person_number: {
        "123.456.789-09": "12345678909",
        "111.111.111-11": None,
        "1234567890": None,
    },
    identifiers.tax_id_verdict: {
        "12345678909": "valid",
        "12345678900": "bad_check",
        "12345678919": "bad_check",
        "00000000000": "placeholder",
        "1234567890x": "malformed",
        None: "missing",
    },
    typed.read_double: {
        " 7. ": 7.0,
        "-.5e1": -5.0,
        "7,5": None,
        "1e999": None,
        "NaN": None,
        "7d": None,
        "7\n": None,
    },
    typed.read_integer: {
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
    },
    typed.read_boolean: {
        " TRUE": True,
        "y": True,
        "0": False,
        "No": False,
        "Sim": None,
    },
}


@pytest.mark.parametrize("clean", EXAMPLES, ids=lambda clean: clean.__name__)
def test_cleaner_returns_expected_values(spark, clean):
    assert_column_results(spark, clean, EXAMPLES[clean])
