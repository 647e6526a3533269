"""Detect and redact personally identifiable information (PII) by expanding around anchor matches.

A single case-insensitive Aho-Corasick pass finds anchors: at-signs, URL schemes, digits and cue words. The parsers in
``pii_parsers`` run only at anchors, scanning left and right for the boundaries of an address or number. Runtime is
linear in text length, and text without anchors costs just that pass. Both column functions run without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from peneira.functions.expressions import ColumnOrName
from peneira.llm import pii_parsers as parsers
from peneira.llm import pii_secrets
from peneira.llm.batches import map_texts

_DOTTED_DIGITS = [f"{left}.{right}" for left in digits for right in digits]


def _expand_cue_variants(*cues: str) -> list[str]:
    """Return the variants of each cue with its words joined by a space, underscore, hyphen or no separator."""
    return list(
        dict.fromkeys(
            cue.replace(" ", separator)
            for cue in cues
            for separator in (" ", "_", "-", "")
        )
    )


# (span kind, parser, lowercase anchors), in the order that spans are reported.
PARSERS: list[tuple[str, parsers.Parser, list[str]]] = [
    ("email", parsers.email, ["@"]),
    ("ip", parsers.ip, _DOTTED_DIGITS),
    ("card", parsers.card, list(digits)),
    ("phone", parsers.phone, [f"+{digit}" for digit in digits]),
    ("international_email", parsers.international_email, ["@"]),
    (
        "masked_email",
        parsers.masked_email,
        ["[at]", "(at)", "{at}", "[arroba]", "(arroba)"],
    ),
    ("ipv6", parsers.ipv6, [":"]),
    (
        "local_phone",
        parsers.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax", "telefone", "celular"],
    ),
    (
        "street_address",
        parsers.street_address,
        ["street", "avenue", "road", "lane", "rua", "avenida", "travessa"],
    ),
    (
        "postal_code",
        parsers.postal_code,
        _expand_cue_variants("cep", "zip", "zip code", "postal code"),
    ),
    (
        "iban",
        parsers.iban,
        [
            "iban",
            *(
                code.lower() + digit
                for code in parsers.IBAN_LENGTHS
                for digit in digits
            ),
        ],
    ),
    ("account", parsers.parse_account, ["account", "acct", "conta"]),
    ("cpf", parsers.parse_cpf, ["cpf"]),
    ("cpf", parsers.parse_bare_cpf, _DOTTED_DIGITS),
    ("cnpj", parsers.parse_cnpj, ["cnpj"]),
    ("cnpj", parsers.parse_bare_cnpj, _DOTTED_DIGITS),
    ("ssn", parsers.parse_ssn, _expand_cue_variants("ssn", "social security")),
    ("login", parsers.login, ["://"]),
    (
        "secret",
        parsers.secret,
        ["token", "password", "passwd", "pwd", "senha", "secret"],
    ),
    (
        "secret",
        parsers.secret,
        _expand_cue_variants("api key", "access key", "private key", "secret key"),
    ),
    ("secret", parsers.credential, ["authorization", "bearer"]),
    ("secret", pii_secrets.prefixed_token, pii_secrets.TOKEN_PREFIXES),
    ("secret", pii_secrets.web_token, ["eyj"]),
    ("private_key", pii_secrets.private_key, ["-----begin "]),
]
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in PARSERS))
# ASCII-only kinds that can be detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, parser, anchors in PARSERS:
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    spans_by_kind = defaultdict(list)
    min_starts = defaultdict(int)
    # Lowercase only ASCII A-Z so that character offsets are preserved.
    for last_index, (length, anchor_parsers) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_index + 1 - length
        for kind, parser in anchor_parsers:
            # Text rejected by one parser can still be matched by other parsers of the same kind.
            min_start = max(min_starts[kind], min_starts[parser])
            if start >= min_start and (
                match := parser(text, start, last_index + 1, min_start)
            ):
                min_starts[kind if match.is_valid else parser] = match.end
                if match.is_valid:
                    spans_by_kind[kind].append(Span(kind, match.start, match.end))
    return [span for kind in KINDS for span in spans_by_kind.get(kind, ())]


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def personal_data(text: ColumnOrName) -> Column:
    """Return all PII spans in a text as ``(kind, start, end)``, using code point offsets with an exclusive end.

    Spans are ordered by ``KINDS`` and then by start. Spans of the same kind never overlap (the leftmost match is kept),
    but spans of different kinds may. A null or empty text has no spans. Other rows and columns do not affect the result.
    """

    def find_batch_spans(texts: pa.StringArray) -> pa.Array:
        return pa.array(list(map(find_spans, texts.to_pylist())), _SPANS_TYPE)

    return map_texts(
        text, find_batch_spans, "array<struct<kind: string, start: int, end: int>>"
    )


def redact(text: ColumnOrName) -> Column:
    """Replace each PII span, or run of overlapping spans, with a placeholder like ``<EMAIL>``. Null becomes empty."""
    return map_texts(
        text,
        lambda texts: pa.array(list(map(_redact_text, texts.to_pylist())), pa.string()),
        "string",
    )
