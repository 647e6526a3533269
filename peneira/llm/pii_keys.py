"""Parse the boundary between a PII keyword and its value in prose, JSON, YAML, XML, shell scripts and HTTP headers.

    pair      = key [closing quote] separator [opening quote] value  |  keyword ["number"] ["is"] value
    key       = an identifier that contains the keyword as a word, e.g. userCpf, api-key or AWS_SECRET_ACCESS_KEY
    separator = ":" | "=" | ":=" | "=>" | ">"

A quoted value may start on a later line than its separator.
"""

from __future__ import annotations

import re
from typing import NamedTuple

_QUOTE = r"""(?:\\?["'`])"""
_REST_OF_KEY = re.compile(r"(?:[_.-]?+[A-Za-z]++[0-9]?+(?![0-9]))*+")
_NUMBER_WORD = r"(?i:[ ]?(?:number|no|nr|n[º°])(?![a-z]))?"
_ASSIGNMENT_SEPARATOR = re.compile(
    rf"{_NUMBER_WORD}[0-9.]?{_QUOTE}?\]?[ \t]*+(?::=|=>|[:=>])[ \t]*+(?:\s*+(?P<quote>{_QUOTE}))?"
)
_PROSE_SEPARATOR = re.compile(rf"{_NUMBER_WORD}(?i: (?:is|é)\b)?[ .:=#]{{0,4}}")


class KeyValueBoundary(NamedTuple):
    """The key end and value start offsets, whether the pair is an assignment, and the value's opening quote."""

    key_end: int
    value_start: int
    is_assigned: bool = False
    quote: str | None = None


def is_word_boundary(text: str, pos: int) -> bool:
    """Return whether ``pos`` is a word boundary in an identifier, marked by a non-letter or a change of case."""
    prev_char = text[max(0, pos - 1) : pos]
    next_char = text[pos : pos + 1]
    if not (prev_char.isalpha() and next_char.isalpha()):
        return True
    return next_char.isupper() and (
        prev_char.islower() or text[pos + 1 : pos + 2].islower()
    )


def parse_key_value_boundary(text: str, keyword_end: int) -> KeyValueBoundary:
    """Parse the text between the end of a keyword and the start of its value."""
    key_end = (
        _REST_OF_KEY.match(text, keyword_end).end()
        if is_word_boundary(text, keyword_end)
        else keyword_end
    )
    if separator := _ASSIGNMENT_SEPARATOR.match(text, key_end):
        return KeyValueBoundary(key_end, separator.end(), True, separator["quote"])
    return KeyValueBoundary(key_end, _PROSE_SEPARATOR.match(text, keyword_end).end())
