"""Heuristics that weight an element's text-to-tag ratios based on its tag and class names."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from peneira.llm.html_lines import Element

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_UNAMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement breadcrumb breadcrumbs contentinfo cookie footer masthead menubar "
    "nav navbar newsletter pager pagination paywall popup promo sidebar signup subscribe toolbar topbar widget".split()
)
# These are also common words, so they can appear in the name of a content section.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "advertising alert alertdialog banner complementary consent cookies copyright dialog foot gdpr header login menu "
    "modal navigation notice recommended related share sharing side social sponsor sponsored".split()
)
_BOILERPLATE_WORDS = (
    _COMMENT_WORDS | _UNAMBIGUOUS_BOILERPLATE_WORDS | _AMBIGUOUS_BOILERPLATE_WORDS
)
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
# Words that describe an element's position or layout without identifying its content.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons col column container content icons inner item items left links "
    "list outer panel posts right section slot stories text this top unit wrap wrapper".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its type.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

# Lines below this weight are low confidence: they are not smoothed with their neighbours, so must be dense on their own.
LOW_CONFIDENCE_WEIGHT = 0.5
_TAG_WEIGHT = 0.001
_MENTION_WEIGHT = 0.9
# The penalty for a boilerplate name shrinks as the element's prose grows: the weight increases between these bounds.
_LEAST_NAME_WEIGHT = 0.01
_GREATEST_NAME_WEIGHT = 0.2
_WEIGHT_PER_CHARACTER = 1 / 3000


class LabelHints(NamedTuple):
    """The nouns that identify an element's type, and whether its labels contain any boilerplate keyword."""

    nouns: frozenset[str]
    mentions_chrome: bool


@lru_cache(maxsize=4096)
def names_of(labels: str) -> LabelHints:
    """Parse labels into hints, treating the last non-layout word of each name as its head noun.

    As in English compounds, "post-comments" identifies comments, while "side-effects" does not identify a sidebar.
    Unambiguous boilerplate keywords also count as the first word, as in "sidebar-primary".
    """
    names = [name for name in labels.split() if not name.startswith(_MODIFIER_PREFIXES)]
    name_tokens = (
        map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name))
        for name in names
    )
    keywords = [
        [word for word in words if word not in _LAYOUT_WORDS] for words in name_tokens
    ]
    has_boilerplate_word = any(
        not _BOILERPLATE_WORDS.isdisjoint(words) for words in keywords
    )
    nouns = frozenset(
        noun
        for words in keywords
        for noun in (
            *_UNAMBIGUOUS_BOILERPLATE_WORDS.intersection(words[:1]),
            *words[-1:],
        )
    )
    return LabelHints(nouns, has_boilerplate_word)


def is_labelled_article(element: Element) -> bool:
    return (
        element.tag == "article"
        or element.tag != "body"
        and bool(names_of(element.labels).nouns & _ARTICLE_WORDS)
    )


def is_labelled_header(element: Element) -> bool:
    return element.tag == "header" or names_of(
        element.labels
    ).nouns & _BOILERPLATE_WORDS == {"header"}


def is_labelled_comments(element: Element) -> bool:
    nouns = names_of(element.labels).nouns
    return not nouns.isdisjoint(_COMMENT_WORDS) and nouns.isdisjoint(_ARTICLE_WORDS)


def name_weight(prose_chars: int) -> float:
    return min(
        _GREATEST_NAME_WEIGHT,
        max(_LEAST_NAME_WEIGHT, prose_chars * _WEIGHT_PER_CHARACTER),
    )


def hint_weight(element: Element, prose_chars: int) -> float:
    """Return the ratio multiplier for an element's lines, given its character count in paragraphs and headings."""
    if element.tag in BOILERPLATE_TAGS:
        return _TAG_WEIGHT
    nouns, has_boilerplate_word = names_of(element.labels)
    if element.tag in ("body", "main") or not (
        has_boilerplate_word or element.tag == "form"
    ):
        return 1.0
    # Exempt headings, since a heading's id just repeats its text.
    is_labelled_boilerplate = (
        nouns & _BOILERPLATE_WORDS
        and nouns.isdisjoint(_ARTICLE_WORDS)
        and not element.is_heading
    )
    if prose_chars and not is_labelled_boilerplate and element.tag != "form":
        return _MENTION_WEIGHT
    return name_weight(prose_chars)
