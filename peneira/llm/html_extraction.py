"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, "CETR", WWW 2010).

1. Convert parser events to lines and compute each line's text-to-tag ratio, counting link text as markup. Tag and
   class name hints only weight the ratios (``html_hints``), so dense prose is retained whatever its class name.
2. Apply Gaussian smoothing, which raises the score of a short line among long ones and lowers that of an isolated one.
3. Find the threshold between dense and sparse lines with k-means (k=2). Detect comment threads of any density by
   their repeated tag paths (``html_threads``), then recluster the remaining lines.
4. Select the elements where dense lines are concentrated as content regions, including their short lines.
   A low-weight element inside a region is retained only if it contains a dense line.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from peneira.functions.expressions import ColumnOrName
from peneira.llm.batches import lengths_to_offsets, map_texts
from peneira.llm.html_hints import (
    BOILERPLATE_TAGS,
    LOW_CONFIDENCE_WEIGHT,
    hint_weight,
    is_labelled_article,
    is_labelled_header,
    name_weight,
    names_of,
)
from peneira.llm.html_lines import HEADINGS, Element, Line, LineReader, build_line_mask
from peneira.llm.html_threads import detect_comment_lines

# Tags that appear within prose and never act as the container of a whole article.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Share of the dense text a child needs to replace its parent. The low threshold applies if it has article markup.
_HIGH_SHARE_THRESHOLD = 0.6
_LOW_SHARE_THRESHOLD = 0.2


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster, using exact k-means (k=2) with the lower centroid fixed at zero.

    Fixing that centroid avoids splitting a page that contains only content.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1))
    ]


class _LineTotals:
    """Prefix sums for totalling a per-line value over any element."""

    def __init__(self, line_values: np.ndarray) -> None:
        self._before = lengths_to_offsets(line_values).tolist()

    def __call__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.first]


class _ClusteredPage:
    """A page's lines, with masks marking the dense lines and the candidates for extraction."""

    def __init__(
        self, lines: list[Line], elements: list[Element], sigma: float
    ) -> None:
        self.lines = lines
        self.elements = elements
        self.sigma = sigma
        self.is_menu = np.array([self._is_menu(line) for line in lines])
        self.is_heading = np.array([line.element.is_heading for line in lines])
        self.is_prose = np.array([line.element.tag in _PROSE_TAGS for line in lines])
        self.chars = (
            np.array([max(0, len(line.text) - line.link_chars) for line in lines])
            * ~self.is_menu
        )
        self.ratios = self.chars / np.array([max(1, line.tags) for line in lines])

        prose_chars = _LineTotals(self.chars * self.is_prose)
        hints = {
            element: weight
            for element in elements
            if (weight := hint_weight(element, prose_chars(element))) < 1
        }
        self.titles = self._titles(hints)
        hints |= {
            header: name_weight(prose_chars(header)) for header in self.titles.values()
        }
        headline_indices = self._headlines(hints)
        for wrapper in self._page_frames(hints, headline_indices):
            del hints[wrapper]
        self.weights = self._weights(hints)
        self.is_dense = self._cluster(self.weights)
        paragraph_indices = np.flatnonzero(self.is_dense & ~self.is_heading).tolist()
        self.in_thread = detect_comment_lines(
            lines, elements, headline_indices, paragraph_indices
        )
        if self.in_thread.any():
            self.is_dense = self._cluster(self.weights * ~self.in_thread)

        n_dense = _LineTotals(self.is_dense)
        sparse = [
            element
            for element, weight in hints.items()
            if weight < LOW_CONFIDENCE_WEIGHT and not n_dense(element)
        ]
        exclusions = dict.fromkeys([*sparse, *hints.keys() & self.titles.values()], 0.0)
        self.is_candidate = (
            self.is_dense
            | (self._weights(exclusions) > 0) & ~self.is_menu & ~self.in_thread
        )

    @staticmethod
    def _is_menu(line: Line) -> bool:
        """Return whether a line is mostly links, except for a single link in a heading, paragraph or table cell."""
        is_prose = line.links < 2 and (
            line.element.tag in HEADINGS or line.element.tag in ("p", "td", "th")
        )
        return (
            line.link_chars + 3 * max(0, line.links - 1) >= 0.8 * len(line.text)
            and not is_prose
        )

    def _titles(self, hints: dict[Element, float]) -> dict[Element, Element]:
        """Map each article title inside a header to that header. The title is exempt from the header's hint weight."""
        articles = {None: None}
        headers = {None: None}
        first_headings = {}
        for element in self.elements:
            is_article = element.tag == "main" or is_labelled_article(element)
            articles[element] = element if is_article else articles[element.parent]
            is_header = (
                hints.get(element, 1) < LOW_CONFIDENCE_WEIGHT
                and articles[element]
                and is_labelled_header(element)
            )
            headers[element] = element if is_header else headers[element.parent]
            if element.is_heading and (
                element.tag == "h1" or articles[element] not in first_headings
            ):
                first_headings[articles[element]] = element
        return {
            title: headers[title] for title in first_headings.values() if headers[title]
        }

    def _weights(self, hints: dict[Element, float]) -> np.ndarray:
        """Compute each line's weight as the product of the hint weights of its enclosing elements."""
        weights = {None: 1.0}
        for element in self.elements:
            weights[element] = weights[
                self.titles.get(element, element).parent
            ] * hints.get(element, 1.0)
        return np.array([weights[line.element] for line in self.lines])

    def _is_outside_chrome_tags(self, hints: dict[Element, float]) -> np.ndarray:
        return (
            self._weights(
                {element: 0.0 for element in hints if element.tag in BOILERPLATE_TAGS}
            )
            > 0
        )

    def _headlines(self, hints: dict[Element, float]) -> list[int]:
        """Return the line indices of candidate ``<h1>`` headlines, falling back to the first highest-level heading."""
        indices = np.flatnonzero(
            self.is_heading & self._is_outside_chrome_tags(hints)
        ).tolist()
        ranked = sorted((self.lines[idx].element.tag, idx) for idx in indices)
        return [idx for tag, idx in ranked if tag == "h1"] or [
            idx for _, idx in ranked[:1]
        ]

    def _page_frames(
        self, hints: dict[Element, float], headline_indices: list[int]
    ) -> list[Element]:
        """Find hinted elements containing the first paragraph after the headline and most of the remaining text.

        Some sites wrap everything in a form, or name the page wrapper after its sidebar.
        """
        hinted = [
            element
            for element in hints
            if element.tag not in BOILERPLATE_TAGS and element.stop - element.first > 1
        ]
        if not hinted:
            return []
        chars = self.chars * self._is_outside_chrome_tags(hints) * ~self.is_heading
        chars[: min(headline_indices, default=0)] = 0
        n_chars = _LineTotals(chars)
        n_prose_lines = _LineTotals(self.is_prose)
        first = np.argmax(chars > 0)
        enclosing = [
            element
            for element in hinted
            if element.first <= first < element.stop and n_prose_lines(element)
        ]
        return [
            element
            for element in enclosing
            if n_chars(element) > _HIGH_SHARE_THRESHOLD * n_chars(self.elements[0])
        ]

    def _cluster(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of dense lines. Low-confidence lines are not smoothed and need a weighted ratio of at least 1."""
        weighted = self.ratios * weights
        is_low_confidence = weights < LOW_CONFIDENCE_WEIGHT
        ratios = np.log1p(weighted) * (~is_low_confidence | (weighted >= 1))
        density = np.where(is_low_confidence, ratios, smoothed(ratios, self.sigma)) * (
            ratios > 0
        )
        return (density >= cluster_threshold(density)) & (ratios > 0)


class _Page(_ClusteredPage):
    """Selects a page's content regions based on where its dense lines are concentrated."""

    def __init__(
        self, lines: list[Line], elements: list[Element], sigma: float
    ) -> None:
        super().__init__(lines, elements, sigma)
        self.is_sure = self.is_dense & (self.weights >= LOW_CONFIDENCE_WEIGHT)
        self.dense_chars = _LineTotals(
            np.ceil(self.chars * self.weights * self.is_dense).astype(int)
        )
        self.dense_lines = _LineTotals(self.is_dense & ~self.is_heading)
        self.dense_prose = _LineTotals(self.is_dense & ~self.is_heading & self.is_prose)
        self.sure_lines, self.candidates = _LineTotals(self.is_sure), _LineTotals(
            self.is_candidate
        )
        self.headlines = _LineTotals(
            np.array([line.element.tag == "h1" for line in lines])
        )
        self.articles = self._articles()

    def _articles(self) -> set[Element]:
        """Find ``<article>`` and ``<main>`` elements with dense text, and wrappers that contain little else."""
        article_chars = defaultdict(int)
        for element in reversed(self.elements):
            if element.tag in ("article", "main"):
                article_chars[element] = self.dense_chars(element)
            article_chars[element.parent] += article_chars[element]
        return {
            el
            for el in self.elements
            if article_chars[el]
            and article_chars[el] >= _HIGH_SHARE_THRESHOLD * self.dense_chars(el)
        }

    def _frames(self) -> tuple[list[Element], list[Element]]:
        """Return the innermost containers of the dense content and the neighbouring elements to exclude."""
        children = defaultdict(list)
        for element in self.elements:
            if self.dense_chars(element):
                children[element.parent].append(element)
        containers = []
        excluded = []
        stack = [self.elements[0]]
        while stack:
            container = stack.pop()
            if container.tag != "article" and (
                main_child := self._leading_part(container, children[container])
            ):
                for part in children[container]:
                    (
                        stack
                        if part is main_child or self._belongs(part, main_child)
                        else excluded
                    ).append(part)
            else:
                containers.append(container)
                excluded += self._fringe(container, children[container])
        return containers, excluded

    def _has_own_headline(self, container: Element) -> bool:
        """Return whether a container below the page level starts with an ``<h1>`` that is its direct child."""
        first_element = self.lines[container.first].element
        return (
            first_element.tag == "h1"
            and first_element.parent is container
            and container.tag not in ("html", "body")
        )

    def _fringe(self, container: Element, parts: list[Element]) -> list[Element]:
        """Find small low-confidence children before or after all other dense text in a non-article container."""
        confident_indices = container.first + np.flatnonzero(
            self.is_sure[container.first : container.stop]
        )
        if (
            container.tag == "main"
            or is_labelled_article(container)
            or self._has_own_headline(container)
            or not len(confident_indices)
        ):
            return []
        outer_parts = [
            part
            for part in parts
            if part.stop <= confident_indices[0] or part.first > confident_indices[-1]
        ]
        return [
            part
            for part in outer_parts
            if self.dense_chars(part)
            < _LOW_SHARE_THRESHOLD * self.dense_chars(container)
        ]

    def _belongs(self, part: Element, main_child: Element) -> bool:
        """Return whether a sibling is also content: enough dense text, or prose not separated by an article boundary."""
        has_enough_text = self.dense_chars(
            part
        ) >= _LOW_SHARE_THRESHOLD * self.dense_chars(part.parent)
        is_separate = part in self.articles or main_child in self.articles
        if not self.sure_lines(part):
            return (
                has_enough_text
                and not is_separate
                and not is_labelled_article(main_child)
            )
        has_prose = self.dense_prose(part) > 0 or self.dense_lines(part) > 1
        return (
            has_enough_text
            or has_prose
            and (
                not is_separate
                or self.headlines(part) > self.headlines(main_child) == 0
            )
        )

    def _leading_part(self, container: Element, parts: list[Element]) -> Element | None:
        """Return the child that holds most of the article, or None if ``container`` itself is the article."""
        total_chars = self.dense_chars(container)
        direct_chars = total_chars - sum(map(self.dense_chars, parts))
        if direct_chars >= _LOW_SHARE_THRESHOLD * total_chars:
            return None
        candidates = [
            part
            for part in parts
            if part.tag not in _PROSE_TAGS and self.candidates(part) > 1
        ]
        candidates += [part for part in parts if part in self.articles]

        def has_article_markup(element: Element) -> bool:
            return element in self.articles or self.headlines(element) > 0

        confident = [part for part in parts if self.sure_lines(part)]
        if (
            len(confident) == 1
            and self.dense_lines(confident[0])
            and (confident[0] in self.articles or is_labelled_article(confident[0]))
        ):
            return confident[0]
        part = max(
            candidates,
            key=lambda element: (
                self.dense_chars(element),
                has_article_markup(element),
            ),
            default=None,
        )
        if (
            part is None
            or self.dense_chars(part)
            < (
                _LOW_SHARE_THRESHOLD
                if has_article_markup(part)
                else _HIGH_SHARE_THRESHOLD
            )
            * total_chars
        ):
            return None
        if part.tag == "body" or part in self.articles:
            return part
        match_key = (part.tag, names_of(part.labels))
        matching_parts = [
            other for other in parts if (other.tag, names_of(other.labels)) == match_key
        ]
        is_repeated_section = len(matching_parts) > 1 and (
            part.labels or part.tag == "section"
        )
        has_own_prose = container.tag not in ("html", "body") and (
            direct_chars or any(other.tag == "p" for other in parts)
        )
        is_whole_article = (
            is_labelled_article(container)
            and self.headlines(container)
            or self._has_own_headline(container)
        )
        return (
            None if is_repeated_section or has_own_prose or is_whole_article else part
        )

    def _dense_stretch(self, container: Element) -> tuple[int, int]:
        """Return the half-open line range of a container's dense prose, extended to include adjacent prose."""
        dense_indices = container.first + np.flatnonzero(
            self.is_dense[container.first : container.stop]
        )
        if not len(dense_indices):
            return container.first, container.first
        longest = max(
            (self.lines[idx] for idx in dense_indices), key=lambda line: len(line.text)
        ).element

        def is_prose(idx: int) -> bool:
            element = self.lines[idx].element
            matches_longest = (element.tag, element.labels) == (
                longest.tag,
                longest.labels,
            )
            return self.is_candidate[idx] and (
                element.tag in _PROSE_TAGS | {"td", "th"} or matches_longest
            )

        prose_indices = [idx for idx in dense_indices.tolist() if is_prose(idx)]
        first = prose_indices[0]
        stop = prose_indices[-1] + 1
        while first > container.first and is_prose(first - 1):
            first -= 1
        while stop < container.stop and is_prose(stop):
            stop += 1
        return first, stop

    def _title_above(self, first: int) -> list[int]:
        """Search all lines before ``first`` for the content's missing headline and return its index, if any, in a list."""
        preceding_indices = np.flatnonzero(self.is_candidate[:first]).tolist()
        for idx in reversed(preceding_indices):
            if self.lines[idx].element.tag == "h1" and not self.lines[idx].links:
                # An <h1> separated from the content by a menu is more likely the site name than a second title.
                return (
                    []
                    if self.is_heading[first] and self.is_menu[idx:first].any()
                    else [idx]
                )
        return [
            idx
            for idx in preceding_indices[-1:]
            if self.is_heading[idx] and not self.is_heading[first]
        ]

    def content(self) -> list[Line]:
        if not self.is_dense.any():
            return []
        containers, excluded = self._frames()
        to_mask = (
            element
            for element in excluded
            if self.dense_lines(element) or element in self.articles
        )
        self.is_candidate &= ~build_line_mask(to_mask, len(self.lines))
        self.is_dense &= self.is_candidate
        spans = [
            (
                self._dense_stretch(el)
                if el.tag in ("html", "body")
                else (el.first, el.stop)
            )
            for el in containers
        ]
        first, stop = min(spans)[0], max(spans)[1]
        # Include subheadings and short paragraphs that fall between content regions.
        is_selected = np.zeros(len(self.lines), bool)
        is_selected[first:stop] = self.is_prose[first:stop]
        for span in spans:
            is_selected[slice(*span)] = True
        content_indices = np.flatnonzero(is_selected & self.is_candidate).tolist()
        if content_indices and not any(
            self.lines[idx].element.tag == "h1" for idx in content_indices
        ):
            content_indices[:0] = self._title_above(content_indices[0])
        return [self.lines[idx] for idx in content_indices]


def extract(html: str, sigma: float = 1.0) -> str:
    reader = LineReader()
    reader.read(html)
    if not reader.lines:
        return ""
    return "\n".join(
        line.text for line in _Page(reader.lines, reader.elements, sigma).content()
    )


def main_text(html: ColumnOrName, sigma: float = 1.0) -> Column:
    """Extract the article from a full HTML page, one block per line in document order, with whitespace collapsed.

    ``sigma`` is the smoothing width, in lines. Character references are decoded and ``<br>`` ends a block.
    Malformed markup is parsed on a best-effort basis. Null, empty and boilerplate-only pages return an empty
    string. If two articles are equally dense, both are included. The result is independent of other rows and columns.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_batch(pages: pa.StringArray) -> pa.Array:
        return pa.array(
            [extract(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return map_texts(html, extract_batch, "string")
