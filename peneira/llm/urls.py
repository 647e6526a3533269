"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from peneira.functions.expressions import ColumnOrName, let
from peneira.llm.corpus import SPACE_CHARACTERS, text_or_empty

# Query parameters used only for referral tracking.
_TRACKING_PARAM = r"(?i)\A(?:utm_[a-z]+|dclid|fbclid|gclid|igshid|mc_cid|mc_eid|msclkid|ref|ref_src|yclid)(?:=|\z)"
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_AUTHORITY_PATH_AND_QUERY = (
    r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+([^/?#]*+)([^?#]*+)\??+([^#]*+)"
)
_HOST_AFFIXES = r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
_INDEX_PAGE = r"(?:\A|/)index\.(?:html?|php)\z"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the raw path between the host and ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def _percent_decode(part: Column) -> Column:
    """Decode percent escapes, preserving plus signs. Return the input unchanged if any escape is malformed."""
    return let(
        part,
        lambda text: F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        ),
    )


def _normalize_path(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(stack, segment))

    def resolve_parent_segments(segments: Column) -> Column:
        resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    segments = F.array_remove(
        F.array_remove(F.split(_percent_decode(path), "/"), ""), "."
    )
    return F.regexp_replace(
        F.array_join(let(segments, resolve_parent_segments), "/"), _INDEX_PAGE, ""
    )


def canonical_url(url: ColumnOrName) -> Column:
    """One spelling for all the addresses of a page, such as ``example.org/a/b?page=2``; null if there is no host.

    The scheme, which may be absent, goes, as do a login, ``www.``, a default port, the fragment, empty and dot
    segments, a final index page and tracking parameters. The host is put in lower case, percent escapes are decoded
    and the parameters are sorted.
    """
    trimmed_url = F.btrim(text_or_empty(url), F.lit(SPACE_CHARACTERS))
    authority, path, query = (
        F.regexp_extract(trimmed_url, _AUTHORITY_PATH_AND_QUERY, group)
        for group in (1, 2, 3)
    )
    host = F.nullif(F.regexp_replace(F.lower(authority), _HOST_AFFIXES, ""), F.lit(""))
    non_tracking_params = F.filter(
        F.split(query, "&"), lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
    )
    canonical_query = F.nullif(
        F.array_join(
            F.sort_array(F.transform(non_tracking_params, _percent_decode)), "&"
        ),
        F.lit(""),
    )
    return F.concat(
        host, F.lit("/"), F.concat_ws("?", _normalize_path(path), canonical_query)
    )
