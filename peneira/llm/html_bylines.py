"""Parse the author and timestamp from a record's opening lines, to distinguish comments from titled sections."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from peneira.llm.html_lines import Line

_MONTH = r"[^\W\d_]{3,9}\.?"
_DATE = (
    r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{2,4}"
    rf"|\d\d?\.? (?:de )?{_MONTH},? (?:de )?\d{{4}}|{_MONTH} \d\d?(?:st|nd|rd|th)?,? \d{{4}}"
)
_TIME = r"\d\d?[:h]\d\d(?::\d\d)?(?: ?[AaPp][Mm])?"
# Separators between a name, a date and a time in English, Portuguese, Spanish, French and German.
_SEPARATOR = r"\W{1,4}(?:(?:on|at|em|às|el|a las|le|à|am|um) )?"
_WORD = r"\w[\w.'-]*+"
_BYLINE = re.compile(
    rf"(?:(?i:by|por|par|von) )?(?P<name>@?{_WORD}(?: {_WORD}){{0,3}}?)"
    rf"(?:{_SEPARATOR}(?P<day>{_DATE}))?(?:{_SEPARATOR}(?P<clock>{_TIME}))?\W{{0,2}}"
)
_DATE_OR_TIME = re.compile(rf"(?:{_DATE})(?:{_SEPARATOR}{_TIME})?|{_TIME}")
# Usernames: "@ana", "ana_92", and the default names that sites assign to anonymous users.
_HANDLE = re.compile(
    r"@\w.*|[a-z][a-z_.]++\d++|(?i:anonymous|commenter|guest|member|reader|user|visitor)[ _-]?\d*+"
)
# Lowercase particles in personal names.
_NAME_PARTICLES = frozenset("da das de del der di do dos e la van von y".split())


class Byline(NamedTuple):
    """Features that accompany a name at the start of a record. A name alone could also be a section title."""

    is_handle: bool
    has_day: bool
    has_clock: bool
    is_heading: bool

    @property
    def signs(self) -> bool:
        """Whether this byline indicates a comment when found outside the article container."""
        return self.is_handle or self.has_day

    @property
    def gives_credit(self) -> bool:
        """Whether it indicates a comment even inside the article, where timelines and schedules also have dates."""
        return self.has_day and (
            self.is_handle or self.has_clock and not self.is_heading
        )


def _parse_byline(lines: Sequence[Line]) -> Byline | None:
    text = " ".join(line.text for line in lines)
    if _DATE_OR_TIME.match(text) or not (match := _BYLINE.fullmatch(text)):
        return None
    is_handle = bool(_HANDLE.fullmatch(match["name"]))
    if not is_handle and not all(
        word[0].isupper() or word in _NAME_PARTICLES for word in match["name"].split()
    ):
        return None
    return Byline(
        is_handle, bool(match["day"]), bool(match["clock"]), lines[0].element.is_heading
    )


def find_byline(opening_lines: Sequence[Line]) -> Byline | None:
    """Find the byline in the first one or two lines of a record. Pass only lines that are followed by more text."""
    has_timestamp_line = len(opening_lines) > 1 and _DATE_OR_TIME.fullmatch(
        opening_lines[1].text
    )
    return _parse_byline(opening_lines[: 2 if has_timestamp_line else 1])
