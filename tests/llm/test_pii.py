"""All addresses, numbers and secrets in this file are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peneira.llm import queries
from peneira.llm.pii import BASE_KINDS, find_spans, personal_data, redact
from tests.llm.corpora import documents, table
from tests.support import (
    assert_column_results,
    assert_rows,
    evaluate_column_function,
    create_df,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    return (
        sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@.-+ ()_%1209é😀٣\n",
    "@b.c",
    "1.2.3",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+55 (11) 9",
    "12345",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_kinds_match_regex_reference(text):
    assert [
        span for span in find_spans(text) if span.kind in BASE_KINDS
    ] == find_pii_by_regex(text)


TOKENS = [
    "AKIA" + "MADEUP00" * 2,
    "ghp_" + "madeUp" * 6,
    "sk-" + "madeup00" * 3,
    "eyJhbGciOiJIUzI1NiJ9.e30.bWFkZQ",
]
TRUNCATED_PRIVATE_KEY = (
    "-----BEGIN RSA PRIVATE KEY-----" + f"\n{'bWFkZSB1cCAg' * 5}" * 3
)
PRIVATE_KEY = f"{TRUNCATED_PRIVATE_KEY}\nbQ==\n-----END RSA PRIVATE KEY-----"


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "ask ana [at] example [dot] org now",
            "masked_email",
            "ana [at] example [dot] org",
        ),
        ("de joão@exemplo.com.br,", "international_email", "joão@exemplo.com.br"),
        ("host 2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
        ("source:2001:db8:0:0:0:0:2:1 up", "ipv6", "2001:db8:0:0:0:0:2:1"),
        ("Telefone: (11) 91234-5678.", "local_phone", "(11) 91234-5678"),
        ("see tel:555-0100-99", "local_phone", "555-0100-99"),
        (
            "lives at 221B North Elm Street, upstairs",
            "street_address",
            "221B North Elm Street",
        ),
        ("in 2020 to 12 5th Avenue.", "street_address", "12 5th Avenue"),
        (
            "mora na Rua São João do Sol, 45 desde",
            "street_address",
            "Rua São João do Sol, 45",
        ),
        ("Avenida 7 de Abril nº 1200.", "street_address", "Avenida 7 de Abril nº 1200"),
        ("CEP: 01234-567,", "postal_code", "01234-567"),
        ("Zip code 12345-6789", "postal_code", "12345-6789"),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 please",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account no.: 12345-678", "account", "12345-678"),
        ("CPF 529.982.247-25", "cpf", "529.982.247-25"),
        ("Social Security number 123-45-6789", "ssn", "123-45-6789"),
        ("ftp://ana:s3nha@localhost/x", "login", "ana:s3nha"),
        ('ACCESS_TOKEN = "00ab12cd34ef56"!!', "secret", "00ab12cd34ef56"),
        (
            f"{'x' * 70} [at] example.org",
            "masked_email",
            f"{'x' * 70} [at] example.org",
        ),
        ('{"cpf": "529.982.247-25"}', "cpf", "529.982.247-25"),
        (r'"{\"userCPF\":\"52998224725\"}"', "cpf", "52998224725"),
        ("<cpf_titular>529.982.247-25</cpf_titular>", "cpf", "529.982.247-25"),
        ("row['phoneNumber'] => '555-0100-99'", "local_phone", "555-0100-99"),
        ("my account number is 12345678.", "account", "12345678"),
        ("zipCode:\t12345", "postal_code", "12345"),
        ("IBAN BE68 5390 0754 7034 BIC GKCCBEBB", "iban", "BE68 5390 0754 7034"),
        ("pay DE89 3704 0044 0532 0130 00 NOW", "iban", "DE89 3704 0044 0532 0130 00"),
        ('"iban": "gb82west12345698765432"', "iban", "gb82west12345698765432"),
        ("apiKey: 00ab12cd34ef56", "secret", "00ab12cd34ef56"),
        ("X-Api-Key: 00ab12cd34ef56", "secret", "00ab12cd34ef56"),
        ("AWS_SECRET_ACCESS_KEY=madeUp/4Tests+only", "secret", "madeUp/4Tests+only"),
        ("<password>00ab12cd</password>", "secret", "00ab12cd"),
        ("senha = 'made up 4 tests';", "secret", "made up 4 tests"),
        ("Authorization: Bearer made.up-token.", "secret", "made.up-token"),
        ('{"authorization": "Basic bWFkZTp1cA=="}', "secret", "bWFkZTp1cA=="),
        ("token: Bearer 00ab12cd34ef56", "secret", "00ab12cd34ef56"),
        ("send bearer 00ab12cd34ef56 along", "secret", "00ab12cd34ef56"),
        ('{"apiKey":\n    "00ab12cd34ef56"}', "secret", "00ab12cd34ef56"),
        ("Ana Lima;529.982.247-25;SP", "cpf", "529.982.247-25"),
        ("a firma (11.222.333/0001-81) fechou", "cnpj", "11.222.333/0001-81"),
        ("CNPJ: 11222333000181.", "cnpj", "11222333000181"),
        *((f"use {token}, then", "secret", token) for token in TOKENS),
        *((f"token={token}", "secret", token) for token in TOKENS),
        ("asia_token=00ab12cd34ef56", "secret", "00ab12cd34ef56"),
        *(
            (f"see {key} and more", "private_key", key)
            for key in (
                PRIVATE_KEY,
                PRIVATE_KEY.replace("\n", r"\n"),
                TRUNCATED_PRIVATE_KEY,
            )
        ),
    ],
)
def test_detects_additional_kinds_by_format_and_context(text, kind, value):
    extra_spans = [
        (span.kind, text[span.start : span.end])
        for span in find_spans(text)
        if span.kind not in BASE_KINDS
    ]
    assert extra_spans == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "We meet at 10:30:15 in hotel 1234567, version 4.0.",
        "Elm Street is 12 miles down the road, 3 Big Streets on; a rua Nova, 12 anos; Rua do Sol",
        "CEP 00000-000, unzip 12345, zip 123456, zip 12345-67",
        "tokenizer=byte_bpe_50k, secretary: room12345, the bearer of bad news, authorization: pending",
        "container: 12345678, telescope 1234567, BE68 5390 0754 70345",
        "529.982.247-26, 1529.982.247-25, 11.222.333/0001-82, 00.000.000/0000-00",
        "Asia, sk-learn-tutorial-for-beginners-2024, hf_hub_download, eyJub3QiOiJvbmUifQ.e30.bWFkZQ",
        "a key starts with -----BEGIN PRIVATE KEY----- and ends with -----END PRIVATE KEY-----",
        "std::vector, a::b and dead::beef",
        "CPF 529.982.247-26, IBAN GB83 WEST 1234 5698 7654 32, SSN 000-12-3456",
        "a token: something else, https://example.org:8080/x, @home, 300.1.2.3, 4111 1111 1111 1112",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


def test_adversarial_inputs_run_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "1",
        "1.",
        "a@",
        "a",
        ":",
        "a:",
        "+1",
        "://a",
        "token=",
        "tel 1",
        "(at)a",
        " Rua",
        "1 A Road ",
    ):
        find_spans(fragment * 50_000 + "@")
    for fragment in ("token_", "Cpf", "iban-", "be1", 'token="', "bearer.", "token "):
        find_spans(fragment * 50_000)
    for fragment in (
        "sk-",
        "eyJa-",
        "eyJa.",
        "-----BEGIN PRIVATE KEY----- a",
        "token=\n",
    ):
        find_spans(fragment * 50_000)
    assert time.process_time() - start_time < 30


def test_handles_nulls_long_texts_and_code_point_offsets(spark):
    padding = "x " * 1_500_000
    expected = {
        None: [],
        "": [],
        "😀 a@b.co": [("email", 2, 8)],
        padding + "10.0.0.1": [("ip", len(padding), len(padding) + 8)],
    }
    assert evaluate_column_function(spark, personal_data, expected) == list(
        expected.values()
    )
    assert documents(spark, []).select(personal_data("text")).collect() == []


def test_redact_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs = create_df(
        spark, "doc_id bigint, text string, kind string", [(None, "a@b.co", "mine")] * 2
    )
    assert_rows(
        docs.withColumn("text", redact("text")), [(None, "<EMAIL>", "mine")] * 2
    )


def test_invalid_utf8_byte_becomes_one_replacement_character(spark):
    # Deliberately corrupt input: 0xFF is never valid in UTF-8.
    docs = spark.sql("select cast(X'FF' as string) || ' a@b.co' as text")
    assert_rows(docs.select(redact("text")), [("\ufffd <EMAIL>",)])


def test_redact_merges_overlapping_spans(spark):
    assert_column_results(
        spark,
        redact,
        {None: "", "to ana@10.0.0.1 or +1 (555) 555-0100.": "to <EMAIL> or <PHONE>."},
    )


def test_personal_data_query_returns_span_counts_and_base_span_digest(
    spark, medium_dir
):
    def build_expected_row(row):
        spans = find_pii_by_regex(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            row["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
            digest,
        )

    result = queries.personal_data_spans(spark, medium_dir)
    assert_rows(
        result.drop("spans", "n_spans", "n_secret"),
        map(build_expected_row, table(medium_dir, "documents")),
    )
    counts = [
        (row.n_spans, row.n_secret, re.findall("[a-z_6]+(?=:[0-9]+:)", row.spans))
        for row in result.collect()
    ]
    assert all(
        (len(kinds), kinds.count("secret") + kinds.count("login")) == tuple(totals)
        for *totals, kinds in counts
    )
    assert any(n_secret for _, n_secret, _ in counts)
