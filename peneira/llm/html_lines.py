"""Convert events from the standard library HTML parser into text lines with markup statistics.

No DOM tree is built. Each element just records its line range, so parsing takes linear time at any nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements that start and end a line.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
# Void elements, and elements whose end tag carries no information.
_NON_CONTAINER_TAGS = _BREAK_TAGS | frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Python rejects integer strings with thousands of digits, and eight digits already exceed the maximum code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning lines ``[first, stop)``. ``labels`` holds its class, id, role and itemprop.

    ``takes_replies`` is true if it contains a ``<textarea>`` at any depth.
    """

    tag: str
    labels: str
    parent: Element | None
    first: int
    stop: int = 0
    takes_replies: bool = False

    @property
    def is_heading(self) -> bool:
        return self.tag in HEADINGS


@dataclass(slots=True)
class Line:
    """The text between two block boundaries. ``tags`` counts the tags inside it and since the previous line.

    ``opening`` is the first inline tag before the text, if any. ``is_dated`` is true if the line has a ``<time>``.
    """

    text: str
    tags: int
    links: int
    link_chars: int
    element: Element
    opening: str
    is_dated: bool


def build_line_mask(elements: Iterable[Element], n_lines: int) -> np.ndarray:
    """Return a boolean mask of the lines covered by any of the given elements, which may be nested."""
    depth_changes = np.zeros(n_lines + 1, int)
    for element in elements:
        depth_changes[element.first] += 1
        depth_changes[element.stop] -= 1
    return depth_changes[:-1].cumsum() > 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden_by_css = "display:none" in style or "visibility:hidden" in style
    return (
        is_hidden_by_css
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class LineReader(HTMLParser):
    """HTML parser whose ``read`` populates ``lines`` and ``elements`` in document order, root element first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", "", None, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._unread_depth = 0
        self._pending: list[str] = []
        self._tags = self._links = self._link_chars = 0
        self._opening: str | None = None
        self._is_dated = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A block inside a skipped element, such as a button, does not close the enclosing paragraph.
        if tag in _BLOCK_TAGS and (
            not self._unread_depth or self._open[-1][0] == self._block.tag
        ):
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._block.tag)
        elif tag == "a" and self._open and self._open[-1][0] == "a":
            self._close("a")
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_line()
        self._tags += not self._unread_depth
        if tag in _NON_CONTAINER_TAGS:
            return

        attributes = dict(attrs)
        is_skipped = tag in _SKIPPED_TAGS or bool(attrs) and _is_hidden(attributes)
        if tag == "a" and "href" not in attributes and not is_skipped:
            return
        self._open.append((tag, is_skipped))
        self._open_counts[tag] += 1
        self._unread_depth += is_skipped
        self._links += tag == "a"
        if tag == "textarea":
            self._block.takes_replies = True
        if tag in _BLOCK_TAGS:
            labels = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            self._block = Element(tag, labels, self._block, len(self.lines))
            self.elements.append(self._block)
        elif not self._unread_depth:
            self._opening = tag if self._opening is None else self._opening
            self._is_dated |= tag == "time"

    def handle_endtag(self, tag: str) -> None:
        self._tags += not self._unread_depth
        if not self._open_counts[tag]:
            if tag in ("p", "br"):
                self._end_line()
        elif (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or self._unread_depth
            or self._open[-1][0] not in _BLOCK_TAGS
        ):
            # An inline formatting end tag, such as a misnested </b>, must not close the enclosing block.
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unread_depth:
            self._pending.append(data)
            if self._opening is None and not data.isspace():
                self._opening = ""
            if self._open_counts["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises an error on unknown section names."""
        return self.parse_bogus_comment(start, report)

    def read(self, page: str) -> None:
        self.feed(
            _OVERLONG_REFERENCE.sub(r"&#\1", page.removeprefix("\N{BYTE ORDER MARK}"))
        )
        # Discard a truncated trailing tag or comment, which would otherwise be emitted as text.
        if self.rawdata.startswith("<") and self.rawdata[1:2].strip():
            self.rawdata = ""
        self.close()
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        self.elements[0].stop = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, was_skipped = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._unread_depth -= was_skipped
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                self._block.stop = len(self.lines)
                self._block.parent.takes_replies |= self._block.takes_replies
                self._block = self._block.parent

    def _end_line(self) -> None:
        if self._pending and not self._unread_depth:
            if text := " ".join("".join(self._pending).split()):
                markup = (
                    self._tags,
                    self._links,
                    self._link_chars,
                    self._block,
                    self._opening or "",
                    self._is_dated,
                )
                self.lines.append(Line(text, *markup))
                self._tags = 0
            self._pending, self._links, self._link_chars = [], 0, 0
        if not self._unread_depth:
            self._opening, self._is_dated = None, False
