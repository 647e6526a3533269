"""Detect user comments as repeated records with matching tag paths (based on Miao et al., WWW 2009).

Comments share a template, so a thread is a group of sibling elements whose first lines have the same tag path.
Article sections also repeat, but comments follow the article and have an author signature. The further outside
the article a group is, the less signature evidence is required, and none is required next to a reply form.
Detection does not depend on the number or length of the records.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np

from peneira.llm.html_bylines import Byline, find_byline
from peneira.llm.html_hints import is_labelled_article, is_labelled_comments
from peneira.llm.html_lines import Element, Line, build_line_mask

_RECORD_TAGS = frozenset(
    "article blockquote div dl li ol p section table tr ul".split()
)
# These headings delimit comments that have no container element.
_SMALL_HEADINGS = frozenset({"h4", "h5", "h6"})
# Elements that hold an author name or date rather than prose or a section title.
_LABEL_TAGS = _SMALL_HEADINGS | frozenset(
    "address article div dt footer header section".split()
)
# A plain paragraph is treated as an author name if the adjacent one is at least this many times as long.
_TEXT_TO_NAME_RATIO = 8

# Patterns for attributions, reply links and thread titles in English, Portuguese, Spanish, French and German.
_ATTRIBUTION = re.compile(
    r"(?i)(?:posted by|(?:reply|responder|répondre|antworten)\Z)"
    r"|.*\b(?:says|said|wrote|writes|commented|disse|diz|escreveu|dice|dijo|dit|écrit|sagt|schrieb) ?:?\Z"
    r"|.*\b(?:minutes?|hours?|days?|weeks?|months?|years?) ago(?: reply)?\Z"
)
_THREAD_TITLE = re.compile(
    r"(?i)[\W\d]*+(?:readers?'? |user |all )?"
    r"(?:comments?|replies|responses|coment[áa]rios|commentaires|kommentare)[\W\d]*+"
)
# Matches the labels of elements that continue the article body.
_BODY_NAME = re.compile("(?i)body|content|text")
# Matches the captions of repeated article components, such as figures and steps.
_CAPTION = re.compile(
    r"(?i)(?:chapter|fig|figure|image|part|photo|source|step|table)\b"
)


def _has_index_in_range(indices: Sequence[int], first: int, stop: int) -> bool:
    return bisect_left(indices, first) < bisect_left(indices, stop)


def _is_attribution(line: Line) -> bool:
    return line.links > 0 and line.is_dated or bool(_ATTRIBUTION.match(line.text))


def _is_majority(matches: Iterable, group: Sequence[Element]) -> bool:
    return 2 * sum(map(bool, matches)) > len(group)


class _ThreadDetector:
    def __init__(
        self,
        lines: list[Line],
        elements: list[Element],
        headline_indices: list[int],
        paragraph_indices: list[int],
    ) -> None:
        self._lines = lines
        self._elements = elements
        self._headlines = headline_indices
        self._paragraphs = paragraph_indices
        path_ids = {}
        self._paths = {None: -1}
        self._articles = {None: None}
        self._is_named = {None: False}
        self._text_starts = {None: -1}
        for element in elements:
            parent = element.parent
            self._paths[element] = path_ids.setdefault(
                (self._paths[parent], element.tag), len(path_ids)
            )
            is_article = element.tag == "main" or is_labelled_article(element)
            self._articles[element] = element if is_article else self._articles[parent]
            is_content = is_article or _BODY_NAME.search(element.labels)
            self._text_starts[element] = (
                element.first if is_content else self._text_starts[parent]
            )
            has_comment_label = is_labelled_comments(
                element
            ) and not _has_index_in_range(headline_indices, element.first, element.stop)
            self._is_named[element] = self._is_named[parent] or has_comment_label
        self._home, self._tail = cache(self._find_home), cache(self._find_tail)

    def _path(self, idx: int) -> tuple:
        return self._paths[self._lines[idx].element], self._lines[idx].opening

    def rows(self) -> Iterator[list[Element]]:
        """Yield groups of sibling elements that start with the same tag path. A group may have a single element."""
        groups, n_siblings = defaultdict(list), Counter()
        for element in self._elements:
            if (
                element.tag in _RECORD_TAGS or element.tag in _SMALL_HEADINGS
            ) and element.stop > element.first:
                n_siblings[element.parent, element.tag] += 1
                if element.tag != "p" or self._lines[element.first].opening:
                    groups[
                        element.parent, element.tag, self._path(element.first)
                    ].append(element)
        for (parent, tag, _), group in groups.items():
            if tag in _SMALL_HEADINGS:
                stops = [*(heading.first for heading in group[1:]), parent.stop]
                yield [
                    Element(tag, "", parent, heading.first, stop)
                    for heading, stop in zip(group, stops)
                ]
            elif tag != "p" or len(group) == n_siblings[parent, tag]:
                # Sibling paragraphs count as records only if they all start with the same inline tag, e.g. a bold name.
                yield group

    def _signatures(self, record: Element) -> list[Line]:
        """Return a record's first and last lines if they are attributions or labels distinct from the adjacent line."""

        def is_signature(idx: int, neighbour_idx: int) -> bool:
            line = self._lines[idx]
            neighbour = self._lines[neighbour_idx]
            if _CAPTION.match(line.text) or neighbour.element.tag == "blockquote":
                return False
            if self._path(idx) == self._path(neighbour_idx) or line.element.tag == "td":
                is_label = _TEXT_TO_NAME_RATIO * len(line.text) <= len(neighbour.text)
            else:
                is_label = (
                    line.element.tag in _LABEL_TAGS
                    or bool(line.opening)
                    and not line.element.is_heading
                )
            return (
                is_label
                and not line.text.endswith((".", "?", "!"))
                or _is_attribution(line)
            )

        boundary_pairs = (
            [(record.first, record.first + 1), (record.stop - 1, record.stop - 2)]
            if record.stop - record.first > 1
            else []
        )
        return [
            self._lines[idx]
            for idx, neighbour_idx in boundary_pairs
            if is_signature(idx, neighbour_idx)
        ]

    def _bylines(self, group: list[Element]) -> list[Byline]:
        leading_lines = (
            self._lines[record.first : min(record.first + 2, record.stop - 1)]
            for record in group
        )
        bylines = (
            find_byline(lines)
            for lines in leading_lines
            if lines and not _CAPTION.match(lines[0].text)
        )
        return [byline for byline in bylines if byline]

    def _n_paragraphs(self, first: int, stop: int) -> int:
        return bisect_left(self._paragraphs, stop) - bisect_left(
            self._paragraphs, first
        )

    def _is_by_readers(self, group: list[Element], container: Element) -> bool:
        """Return whether repeated records at the end of an article have bylines, or are untitled and by a reply form."""
        record, bylines = group[0], self._bylines(group)
        if container.stop > record.first:
            # By HTML convention, a nested <article> represents a comment on the enclosing one.
            is_nested = record.tag == container.tag == "article"
            return _is_majority(
                (
                    byline.gives_credit or is_nested and not byline.is_heading
                    for byline in bylines
                ),
                group,
            )
        is_content = (
            self._lines[record.first].element.is_heading
            or self._text_starts.get(record, record.first) >= container.stop
        )
        has_reply_form = (
            record.parent.takes_replies
            and record.parent.first >= container.stop
            and record.tag == "div"
        )
        return (
            _is_majority((byline.signs for byline in bylines), group)
            or has_reply_form
            and not is_content
        )

    def _find_home(self, headline_idx: int) -> Element:
        """Find the headline's enclosing article, or else the smallest element containing it and its first paragraph."""
        container = self._lines[headline_idx].element
        if (article := self._articles[container]) and article.stop - headline_idx > 1:
            return article
        first_paragraph = self._paragraphs[
            bisect_left(self._paragraphs, headline_idx) :
        ][:1] or [len(self._lines)]
        while container.parent and (
            container.stop <= first_paragraph[0] or container.stop - container.first < 2
        ):
            container = container.parent
        return container

    def _find_tail(self, headline_idx: int) -> range:
        """Return the line range between a multi-paragraph ``<article>`` or ``<main>`` and the next content section."""
        container = self._home(headline_idx)
        title_level = max("h2", self._lines[headline_idx].element.tag)
        if (
            container.tag not in ("article", "main")
            or self._n_paragraphs(headline_idx, container.stop) < 2
        ):
            return range(0)

        def starts_content(idx: int) -> bool:
            element = self._lines[idx].element
            return (
                self._text_starts[element] >= container.stop
                or element.is_heading
                and element.tag <= title_level
            )

        remaining = range(container.stop, len(self._lines))
        return range(
            remaining.start, next(filter(starts_content, remaining), remaining.stop)
        )

    def is_thread(self, group: list[Element]) -> bool:
        first_record = group[0]
        first = group[0].first
        stop = group[-1].stop
        is_repeated = len(group) > 1
        n_prior_headlines = bisect_left(self._headlines, first)
        if (
            n_prior_headlines
            and first in (tail := self._tail(self._headlines[n_prior_headlines - 1]))
            and stop <= tail.stop
        ):
            return True
        if _has_index_in_range(self._headlines, first, stop) or stop - first < 2:
            return False
        signatures = list(map(self._signatures, group))
        has_signatures = _is_majority(signatures, group)
        has_comment_label = all(
            self._is_named.get(record, self._is_named[record.parent])
            for record in group
        )
        if has_comment_label and (is_repeated or has_signatures):
            return True

        article_start = (
            self._headlines[n_prior_headlines - 1]
            if n_prior_headlines
            else min(self._paragraphs[:1], default=first)
        )
        if article_start >= first:
            return False
        container = self._home(article_start)
        is_outside = container.stop <= first
        is_last = not _has_index_in_range(
            self._paragraphs,
            stop,
            first_record.parent.stop if is_outside else container.stop,
        )
        title_candidates = self._lines[first - 1 : first if is_repeated else first + 1]
        has_thread_title = any(
            _THREAD_TITLE.fullmatch(line.text) for line in title_candidates
        )
        if is_outside and container is self._articles[container]:
            is_continuation = (
                first_record.parent,
                first_record.tag,
                first_record.labels,
            ) == (container.parent, container.tag, container.labels)
            return (
                has_signatures
                or has_thread_title
                or is_repeated
                and not is_continuation
            )
        if (
            has_thread_title
            and is_last
            and (is_repeated or has_signatures or has_comment_label)
        ):
            return True
        follows_article = (
            self._n_paragraphs(article_start, min(first, container.stop)) > 1
        )
        if (
            is_repeated
            and is_last
            and follows_article
            and self._is_by_readers(group, container)
        ):
            return True
        has_attribution = _is_majority(
            (any(map(_is_attribution, lines)) for lines in signatures), group
        )
        if is_outside:
            return has_attribution or has_signatures and is_repeated and is_last
        return (
            has_attribution
            and is_repeated
            and is_last
            and _has_index_in_range(self._paragraphs, article_start, first)
        )


def detect_comment_lines(
    lines: list[Line],
    elements: list[Element],
    headline_indices: list[int],
    paragraph_indices: list[int],
) -> np.ndarray:
    """Return a mask of comment and thread title lines, given the line indices of the headlines and dense paragraphs."""
    detector = _ThreadDetector(lines, elements, headline_indices, paragraph_indices)
    threads = list(filter(detector.is_thread, detector.rows()))
    comment_mask = build_line_mask(
        (record for thread in threads for record in thread), len(lines)
    )
    for first_record, *_ in threads:
        if first_record.first and _THREAD_TITLE.fullmatch(
            lines[first_record.first - 1].text
        ):
            comment_mask[first_record.first - 1] = True
    return comment_mask
