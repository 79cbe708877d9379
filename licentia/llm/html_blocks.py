"""Split an HTML page into flat text blocks and compute a feature vector for each block."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "furniture_density",
    "is_title",
    "is_paragraph",
    "in_body",
    "page_is_flat",
)
# Cap on the word count feature: a block this long is prose, and additional words add no signal.
_LONG_BLOCK_THRESHOLD = 40

# Tags grouped by their effect on text flow.
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "iframe", "noscript"}
_IGNORED_TAGS = {
    "template",
    "svg",
    "select",
    "button",
    "object",
    "canvas",
    "audio",
    "video",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set(
    "body div section article main nav aside header footer form dialog td".split()
)
# Maps list and table tags to the open elements they implicitly close, innermost first.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_BLOCK_TAGS = {
    *_CONTAINER_TAGS,
    *_IMPLIED_END_TAGS,
    *"html p h1 h2 h3 h4 h5 h6 br hr ul ol dl menu table caption pre".split(),
}
_BLOCK_TAGS |= {
    "blockquote",
    "figure",
    "figcaption",
    "address",
    "details",
    "summary",
    "fieldset",
    "legend",
    "center",
}
# Keywords in tag names, roles, classes and ids that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo
    aside sidebar complementary widget related notice alert cookie cookies consent dialog modal popup ad ads advert
    adverts advertisement promo sponsor sponsored form newsletter subscribe share social comment comments reply
    replies discussion""".split()
)
_CONTENT_KEYWORDS = {"article", "content", "entry", "main", "post", "story"}
_CONTENT_TAG_RANKS = {"main": 2, "article": 3}

# Every alternative can terminate at the end of input, so malformed markup is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-social say nothing about the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
# Python rejects very long integer strings. Eight digits already exceed the largest Unicode code point.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def extract_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's non-empty blocks in order, along with their ``FEATURES`` matrix. Accepts any string.

    Densities are fractions of a block's visible characters. ``in_body`` marks the main content region,
    as inferred from the page structure, and ``page_is_flat`` is set if that region covers every block.
    """
    page = _ParsedPage(html)
    if not page.blocks:
        return [], np.empty((0, len(FEATURES)))
    unlinked_runs = [
        run for _, runs in page.blocks for run in runs if not run.element.linked
    ]
    _propagate_boilerplate(page, unlinked_runs)
    in_body = _mark_main_content(
        page, [run for run in unlinked_runs if not run.element.furniture]
    )
    is_flat = all(in_body[runs[0].element.number] for _, runs in page.blocks)

    text_features, context_features = [], []
    for text, runs in page.blocks:
        size = sum(run.size for run in runs)
        element = runs[0].element
        text_features.append(
            (
                min(text.count(" ") + 1, _LONG_BLOCK_THRESHOLD),
                sum(run.size for run in runs if run.element.linked) / size,
            )
        )
        boilerplate_density = (
            sum(run.size for run in runs if run.element.furniture) / size
        )
        context_features.append(
            (
                boilerplate_density,
                element.block_tag == "h1",
                element.block_tag == "p",
                in_body[element.number],
                is_flat,
            )
        )
    padded = np.array([(0, 0), *text_features, (0, 0)], float)
    return [text for text, _ in page.blocks], np.hstack(
        [padded[1:-1], padded[:-2], padded[2:], context_features]
    )


@dataclass(eq=False)
class _Element:
    """An HTML element and the state inherited from its ancestors. Other elements are referenced by index."""

    tag: str = ""
    number: int = 0
    parent: int = 0
    block_tag: str = ""
    rank: int = 0
    linked: bool = False
    unseen: bool = False
    furniture: bool = False


class _TextRun(NamedTuple):
    """Text between two tags."""

    size: int
    element: _Element


class _ParsedPage:
    """The elements and text blocks of a page, parsed with browser-like tolerance for malformed HTML."""

    def __init__(self, html: str):
        self.elements, self.blocks = [_Element()], []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._texts, self._runs = [], []
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (closing, tag, attributes) = markup.end(), markup.groups("")
            if closing:
                self._close(tag.lower())
            elif tag.lower() in _RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def totals(self, values: Iterable[tuple[int, _Element]]) -> list[int]:
        """Return the sum of the values in each element's subtree."""
        sums = [0] * len(self.elements)
        for value, element in values:
            sums[element.number] += value
        for element in reversed(self.elements[1:]):
            sums[element.parent] += sums[element.number]
        return sums

    def within(self, root_index: int) -> list[bool]:
        """Return a mask of the elements in the subtree rooted at ``root_index``, including the root."""
        in_subtree = [root_index == 0]
        for element in self.elements[1:]:
            in_subtree.append(
                element.number == root_index or in_subtree[element.parent]
            )
        return in_subtree

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS and attributes.endswith("/"):
            return
        if tag in _BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
        for sibling in _IMPLIED_END_TAGS.get(tag, "").split():
            if sibling == self._open[-1].block_tag:
                self._close(sibling)

        parsed_attrs = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        labels = _MODIFIER_CLASS_PATTERN.sub(
            "",
            " ".join(
                parsed_attrs.get(name, "")
                for name in ("class", "id", "role", "itemprop")
            ),
        )
        keywords = (
            {tag, *map(str.lower, _NAME_PART_PATTERN.findall(labels))}
            if tag not in ("html", "body")
            else set()
        )
        hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
            "style", ""
        ).replace(" ", "")
        parent, index = self._open[-1], len(self.elements)
        element = _Element(
            tag,
            index,
            parent.number,
            block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
            rank=max(
                parent.rank,
                _CONTENT_TAG_RANKS.get(tag, bool(keywords & _CONTENT_KEYWORDS)),
            ),
            linked=parent.linked or tag == "a" and "href" in parsed_attrs,
            unseen=parent.unseen or tag in _IGNORED_TAGS or hidden,
            furniture=bool(keywords & _BOILERPLATE_KEYWORDS),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            self._texts.append(
                text := unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw_text))
            )
            if size := len(text.strip()):
                self._runs.append(_TextRun(size, self._open[-1]))

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append((" ".join("".join(self._texts).split()), self._runs))
        self._texts, self._runs = [], []


def _propagate_boilerplate(page: _ParsedPage, unlinked_runs: list[_TextRun]) -> None:
    """Propagate boilerplate flags to descendants, exempting elements that wrap the title and most of the text."""
    sizes = page.totals(unlinked_runs)
    title_counts = page.totals(
        (1, element) for element in page.elements if element.tag in ("h1", "main")
    )
    for element in page.elements[1:]:
        wraps_page = (
            title_counts[element.number] and 2 * sizes[element.number] > sizes[0]
        )
        element.furniture = (
            element.furniture
            and not wraps_page
            or page.elements[element.parent].furniture
        )


def _mark_main_content(page: _ParsedPage, content_runs: list[_TextRun]) -> list[bool]:
    """Return a mask of the main content elements, given the text runs that are neither links nor boilerplate.

    Use the highest-ranked content markup (article, then main, then a content keyword) that holds a
    quarter of that text, or an eighth plus a title. Fall back to the title's container, and then to
    the densest container.
    """
    size_by_min_rank = [
        sum(size for size, element in content_runs if element.rank >= rank)
        for rank in range(4)
    ]
    title_rank = max(
        (element.rank for element in page.elements if element.tag == "h1"), default=0
    )
    best_rank = max(
        rank
        for rank, size in enumerate(size_by_min_rank)
        if size * (8 if rank <= title_rank else 4) >= size_by_min_rank[0]
    )
    if best_rank:
        return [element.rank >= best_rank for element in page.elements]
    block_counts = page.totals((1, runs[0].element) for _, runs in page.blocks)
    title_container = _find_title_container(page, content_runs, block_counts)
    return page.within(
        title_container
        if block_counts[title_container] < block_counts[0]
        else _find_densest_container(page, content_runs, block_counts)
    )


def _find_title_container(
    page: _ParsedPage, content_runs: list[_TextRun], block_counts: list[int]
) -> int:
    """Find the last ``h1`` before the longest run and return its nearest ancestor with an eighth of the text."""
    longest_run_element = max(content_runs, key=lambda run: run.size).element
    sizes = page.totals(content_runs)
    index = max(
        (
            element.number
            for element in page.elements[: longest_run_element.number + 1]
            if element.tag == "h1"
        ),
        default=0,
    )
    while index and (
        8 * sizes[index] < sizes[0]
        or block_counts[index] == 1
        or page.elements[index].tag == "h1"
    ):
        index = page.elements[index].parent
    return index


def _find_densest_container(
    page: _ParsedPage, content_runs: list[_TextRun], block_counts: list[int]
) -> int:
    """Return the container that directly holds the most text. Single-block containers count as paragraphs."""
    containers, sizes = [0], Counter()
    for element in page.elements[1:]:
        is_container = (
            element.tag in _CONTAINER_TAGS and block_counts[element.number] > 1
        )
        containers.append(
            element.number if is_container else containers[element.parent]
        )
    for size, element in content_runs:
        sizes[containers[element.number]] += size
    return max(sizes, key=sizes.get)
