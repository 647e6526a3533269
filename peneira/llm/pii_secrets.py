"""Parsers for credentials that can be detected by format alone, without a preceding key."""

from __future__ import annotations

import base64
import re

from peneira.llm.pii_parsers import Match

# Access token prefixes of well-known services, mapped to the pattern of the token body.
_TOKEN_BODY_PATTERNS = {
    "AKIA ASIA": r"[A-Z0-9]{16}",
    "AIza": r"[A-Za-z0-9_-]{35}",
    "ghp_ gho_ ghu_ ghs_ ghr_ hf_ npm_ sk_live_ rk_live_": r"[A-Za-z0-9]{24,}+",
    "github_pat_ glpat- sk- xoxb- xoxp-": r"[A-Za-z0-9_-]{20,}+",
}
_TOKEN_PATTERNS = {
    prefix.lower(): re.compile(rf"{prefix}({body_pattern})(?![\w-])")
    for prefixes, body_pattern in _TOKEN_BODY_PATTERNS.items()
    for prefix in prefixes.split()
}
TOKEN_PREFIXES = list(_TOKEN_PATTERNS)

_ALPHANUMERIC_RUN = re.compile(r"[A-Za-z0-9]{12,}+")
_JWT_PATTERN = re.compile(
    r"(eyJ[A-Za-z0-9_-]++)\.[A-Za-z0-9_-]*+(?:\.[A-Za-z0-9_-]++){1,3}"
)
_PEM_HEADER = re.compile(r"-----BEGIN (?:[A-Z0-9]++ )?PRIVATE KEY(?: BLOCK)?-----")
_PEM_FOOTER = r"-----END [A-Z0-9 ]++-----"
# Keys embedded in JSON or environment files have escaped line breaks.
_PEM_SEPARATOR = r"(?:\s|\\[nr])"
_COMPLETE_PEM_BODY = re.compile(rf"(?:[^-]++|-(?!----))*+{_PEM_FOOTER}")
_TRUNCATED_PEM_BODY = re.compile(rf"(?:{_PEM_SEPARATOR}++[A-Za-z0-9+/=]{{16,}}+)++")


def _is_token_start(text: str, pos: int) -> bool:
    """Return whether ``pos`` starts a run of token characters. Matching only there avoids rescanning the run."""
    return pos == 0 or not (text[pos - 1].isalnum() or text[pos - 1] in "_-")


def prefixed_token(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an access token with a known service prefix, rejecting plain hyphenated words."""
    if not _is_token_start(text, start) or not (
        match := _TOKEN_PATTERNS[text[start:end].lower()].match(text, start)
    ):
        return None
    is_plain_words = all(
        run.isalpha() and run[1:].islower()
        for run in _ALPHANUMERIC_RUN.findall(match[1])
    )
    return Match(*match.span(), not is_plain_words)


def web_token(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a JSON Web Token (RFC 7519): dot-separated base64url segments with an ``alg`` field in the header."""
    if not _is_token_start(text, start) or not (
        match := _JWT_PATTERN.match(text, start)
    ):
        return None
    aligned_header = match[1][: len(match[1]) // 4 * 4]
    return (
        Match(*match.span())
        if b'"alg"' in base64.urlsafe_b64decode(aligned_header)
        else None
    )


def private_key(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a PEM private key (RFC 7468) through its footer, or through its last data line if it is truncated."""
    if not (header := _PEM_HEADER.match(text, start)):
        return None
    body = _COMPLETE_PEM_BODY.match(text, header.end()) or _TRUNCATED_PEM_BODY.match(
        text, header.end()
    )
    return body and Match(start, body.end(), bool(_ALPHANUMERIC_RUN.search(body[0])))
