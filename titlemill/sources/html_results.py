"""Extract search hits from an HTML result page."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


@dataclass(frozen=True)
class ResultSelectors:
    """Selectors for the parts of a search hit, in ``tag`` or ``tag.class`` form."""

    block: str = "div.gs_r"
    entry: str = "div.gs_ri"
    title: str = "h3.gs_rt"
    byline: str = "div.gs_a"


@dataclass(slots=True)
class _Element:
    """An HTML element and the range of text fragments it spans. ``end`` is None if unclosed."""

    tag: str
    href: str | None
    start: int
    end: int | None = None


class _ParsedPage(HTMLParser):
    """Parser that collects a page's text fragments and the elements matching each selector.

    Parsing takes linear time even with thousands of unclosed elements.
    """

    def __init__(self, body: str, selectors: Iterable[str]) -> None:
        super().__init__()
        self.matches: dict[str, list[_Element]] = {
            selector: [] for selector in selectors
        }
        self._pieces = [""]
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self.feed(body)
        # Any buffered input is either trailing text or truncated markup. Flush only the text.
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag, attrs) -> None:
        self._pieces.append("")
        if tag in _VOID_TAGS:
            return
        attr_map = dict(reversed(attrs))
        element = _Element(tag, attr_map.get("href"), start=len(self._pieces) - 1)
        for selector in {
            tag,
            *(f"{tag}.{name}" for name in (attr_map.get("class") or "").split()),
        }:
            if selector in self.matches:
                self.matches[selector].append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self._pieces)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break
        self._pieces.append("")

    def handle_data(self, data) -> None:
        if not self._open or self._open[-1].tag not in ("script", "style"):
            self._pieces[-1] += data

    def handle_comment(self, data) -> None:
        self._pieces.append("")

    def parse_marked_section(self, i, report=1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def first(self, parent: _Element | None, selector: str) -> _Element | None:
        """Return the first descendant of ``parent`` that matches the selector, or None."""
        if parent is None:
            return None
        matches = self.matches[selector]
        index = bisect_right(matches, parent.start, key=attrgetter("start"))
        is_descendant = index < len(matches) and (
            parent.end is None or matches[index].start < parent.end
        )
        return matches[index] if is_descendant else None

    def text(self, element: _Element | None) -> str | None:
        """Strip the element's text fragments and join them without a separator."""
        if element is None:
            return None
        return "".join(map(str.strip, self._pieces[element.start : element.end]))


def extract_hits(
    body: str, selectors: ResultSelectors = ResultSelectors()
) -> list[dict[str, str | None]]:
    """Return ``title``, ``authors`` and ``link`` for each result with a title, in page order."""
    page = _ParsedPage(
        body, (selectors.block, selectors.entry, selectors.title, selectors.byline, "a")
    )
    hits = []
    for block in page.matches[selectors.block]:
        entry = page.first(block, selectors.entry)
        heading = page.first(entry, selectors.title)
        if title := page.text(heading):
            anchor = page.first(heading, "a")
            authors = page.text(page.first(entry, selectors.byline))
            hits.append(
                {"title": title, "authors": authors, "link": anchor and anchor.href}
            )
    return hits
