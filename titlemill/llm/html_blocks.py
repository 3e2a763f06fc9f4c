"""Parse a web page into a flat list of text blocks with classification features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_headline",
    "in_furniture",
    "in_article",
    "in_densest",
)

# HTML tags grouped by layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags and class, id or role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs byline comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion foot footer form gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup related
    replies reply share side sidebar signup social subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Word count multiplier for containers that have a headline.
_HEADLINE_BONUS = 4
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the range of text blocks it spans."""

    tag: str
    start: int
    end: int = 0
    is_unseen: bool = False
    # The nearest block-level and container ancestors, including the element itself.
    block: _Element | None = None
    container: _Element | None = None


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def is_headline(self) -> bool:
        return self.element.tag == "h1"


class _PageParser(HTMLParser):
    """Lenient linear-time HTML parser. Drops an unterminated trailing tag or comment."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.furniture: list[_Element] = []
        self.articles: list[_Element] = []
        root = _Element("", 0)
        root.block = root.container = root
        self._open, self._open_tags = [root], Counter()
        self._texts: list[str] = []
        self._linked = self._breaks = 0
        # HTML treats marked sections as bogus comments. The trailing space flushes buffered text.
        self.feed(html.replace("<![", "<! [") + " ")
        self._end_block()
        while self._open:
            self._open.pop().end = len(self.blocks)

    def _end_block(self) -> None:
        if self._texts and (words := "".join(self._texts).split()):
            text = " ".join(words)
            density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(_Block(text, len(words), density, self._open[-1].block))
        self._texts, self._linked, self._breaks = [], 0, 0

    def _mark(self, element: _Element, attributes: dict[str, str | None]) -> None:
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = {element.tag, *map(str.lower, _NAME_WORD_PATTERN.findall(names))}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if is_hidden or (element.tag == "span" and words & _ADVERT_WORDS):
            element.is_unseen = True
        elif element.tag in _BLOCK_TAGS and element.tag not in ("html", "body"):
            # An article's header contains its headline; any other header is boilerplate.
            in_article = words & _ARTICLE_WORDS or any(
                map(self._open_tags.get, _ARTICLE_WORDS)
            )
            if words & _BOILERPLATE_WORDS or ("header" in words and not in_article):
                self.furniture.append(element)
            elif words & _ARTICLE_WORDS:
                self.articles.append(element)

    def handle_starttag(self, tag, attrs) -> None:
        if tag == "br" and not self._open[-1].is_unseen:
            # A single <br> is whitespace; two in a row start a new paragraph.
            self._texts.append(" ")
            self._breaks += 1
        if self._breaks > 1 or (tag in _BLOCK_TAGS and not self._open[-1].is_unseen):
            self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(
            open_tag := self._open[-1].block.tag, ()
        ):
            self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = _Element(
            tag, len(self.blocks), is_unseen=parent.is_unseen or tag in _INVISIBLE_TAGS
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        if tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS or (attrs and tag != "a"):
            self._mark(element, dict(attrs))
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.block is element and not element.is_unseen:
                self._end_block()
            self._open.pop().end = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data) -> None:
        if not self._open[-1].is_unseen:
            self._texts.append(data)
            if not data.isspace():
                self._breaks = 0
            if self._open_tags["a"]:
                self._linked += len("".join(data.split()))


def _coverage_mask(elements: list[_Element], n_blocks: int) -> list[bool]:
    """Return a mask of the blocks contained in any of the elements."""
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


class _PrefixSums:
    """Prefix sums of a per-block value, for summing over an element's block range."""

    def __init__(self, block_values: Iterable[float]) -> None:
        self._before = list(accumulate(block_values, initial=0))

    def within(self, element: _Element) -> float:
        return self._before[element.end] - self._before[element.start]

    def mostly_within(self, element: _Element) -> bool:
        return 2 * self.within(element) > self._before[-1]


def _boilerplate_mask(page: _PageParser, headline_sums: _PrefixSums) -> list[bool]:
    """Return a mask of the blocks inside boilerplate elements.

    A form, or an element with a name like ``has-sidebar``, is not treated as boilerplate if it
    contains a headline and most of the page's words.
    """
    word_sums = _PrefixSums(block.words for block in page.blocks)
    boilerplate = [
        element
        for element in page.furniture
        if element.tag in _BOILERPLATE_TAGS
        or not (word_sums.mostly_within(element) and headline_sums.within(element))
    ]
    return _coverage_mask(boilerplate, len(page.blocks))


def _article_membership(
    page: _PageParser, content_word_counts: list[float], headline_sums: _PrefixSums
) -> list[int]:
    """Label each block 1 inside the marked article, -1 outside it, or 0 if the page has none."""
    word_sums = _PrefixSums(content_word_counts)

    def rank_key(element: _Element) -> tuple[bool, bool, bool, int]:
        signals = word_sums.mostly_within(element), headline_sums.within(element) > 0
        return (
            element.tag == "article" and any(signals),
            *signals,
            element.start - element.end,
        )

    candidates = [element for element in page.articles if any(rank_key(element)[:2])]
    if not candidates:
        return [0] * len(page.blocks)
    return [
        1 if inside else -1
        for inside in _coverage_mask([max(candidates, key=rank_key)], len(page.blocks))
    ]


def _densest_container_mask(
    page: _PageParser, content_word_counts: list[float]
) -> list[bool]:
    """Return a mask of the blocks in the container with the most content words.

    Words count towards their nearest container only, and containers with a headline are boosted.
    """
    headline_containers = {
        block.element.container for block in page.blocks if block.is_headline
    }
    scores = Counter()
    for block, n_words in zip(page.blocks, content_word_counts):
        container = block.element.container
        scores[container] += n_words * (
            _HEADLINE_BONUS if container in headline_containers else 1
        )
    return _coverage_mask(
        [container for container, _ in scores.most_common(1)], len(page.blocks)
    )


def text_blocks(html: str | None) -> list[tuple]:
    """Return the text and ``FEATURES`` of each visible block, in document order."""
    page = _PageParser(html or "")
    is_headline = [block.is_headline for block in page.blocks]
    in_boilerplate = _boilerplate_mask(page, _PrefixSums(is_headline))
    content_word_counts = [
        0 if is_boilerplate else block.words * (1 - block.link_density)
        for block, is_boilerplate in zip(page.blocks, in_boilerplate)
    ]
    in_article = _article_membership(
        page, content_word_counts, _PrefixSums(is_headline)
    )
    layout_features = zip(
        is_headline,
        in_boilerplate,
        in_article,
        _densest_container_mask(page, content_word_counts),
    )
    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0.0),
    ]
    return [
        (block.text, *current, *previous, *following, *map(int, layout))
        for block, previous, current, following, layout in zip(
            page.blocks,
            text_features,
            text_features[1:],
            text_features[2:],
            layout_features,
        )
    ]
