"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a
weight that decays per level. A container's score is discounted by its link density. The top-scoring container
is kept, along with siblings that appear to continue it. This is a map-only operation with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.cluster import prepare_workers
from footfall.llm.corpus import sanitize_text

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article blockquote body center details div dl fieldset figure hr html main ol section table tbody td "
    "tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_WRAPPER_TAGS = frozenset("article div form main section".split())
_LANDMARK_TAGS = frozenset("article h1 main".split())
# Open elements that a start tag implicitly closes. Every block tag also closes an open `<p>`.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate or as content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Names like `has-sidebar` or `tag-social` are modifiers and do not identify the element's role.
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())

_TAG_START = re.compile("<[A-Za-z/!]")
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 1.5
# A sibling must reach this fraction of the top score, and also this minimum score if its tag or class differs.
_SIBLING_SHARE, _STRANGER_POINTS = 0.2, 10
_SENTENCE_CHARS = 25
_PARAGRAPH_CHARS = 80
_ARTICLE_CHARS = 250
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8

# The line and column of a start tag.
_Position = tuple[int, int]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    article: _Element | None = None
    style: str | None = None
    skipped: bool = False
    in_link: bool = False
    bonus: float = 1.0
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    has_title: bool = False
    points: float = 0.0
    own_points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_menu(self) -> bool:
        has_prose = self.chars - self.link_chars >= _PARAGRAPH_CHARS
        return (
            self.tag in _CONTAINER_TAGS
            and self.link_density > _MENU_LINK_DENSITY
            and not has_prose
        )

    @property
    def score(self) -> float:
        return self.points * self.bonus * (1 - self.link_density)


class _PageParser(HTMLParser):
    """Parse a page into `elements` in document order and text `blocks`, each paired with its enclosing paragraph.

    Elements that start at `wrapper_positions` are not skipped, even if they are marked as boilerplate.
    """

    def __init__(self, html: str, wrapper_positions: Collection[_Position] = ()):
        super().__init__()
        self._wrappers = wrapper_positions
        self._boxes = {}
        self._current = root = _Element("")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        # A truncated page may end in the middle of a tag.
        truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(html[: truncated_tag.start()] if truncated_tag else html)
        self.close()
        self._end_block()

    def wrappers(self) -> set[_Position]:
        """Return the positions of boilerplate containers that hold the title and most of the prose.

        Some sites wrap the whole page in a form or a misleadingly named container.
        """
        if any(
            element.tag in _LANDMARK_TAGS and not element.skipped
            for element in self.elements
        ):
            return set()
        for element in reversed(self.elements[1:]):
            element.parent.prose_chars += element.prose_chars
            element.parent.has_title |= element.has_title or element.tag == "h1"
        threshold = max(self.elements[0].prose_chars / 2, _ARTICLE_CHARS)
        return {
            position
            for position, container in self._boxes.items()
            if container.has_title and container.prose_chars > threshold
        }

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The standard library parser may fail on it."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        while tag in _BLOCK_TAGS and (
            (block := self._current.block).tag == "p"
            or block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._leave(block.tag)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        # An unmatched inline end tag must not close the enclosing blocks.
        element = self._current
        while element.tag != tag and element is not element.block:
            element = element.parent
        if element.tag == tag or tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.in_link and self._current.tag not in _SKIPPED_TAGS:
            self._current.prose_chars += len(data.strip())
        if not self._current.skipped:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._current.in_link:
                self._link_chars += len(data.strip())

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._current
        in_article = parent.article is not None
        is_boilerplate, is_content = (
            _classify_attributes(attrs, in_article)
            if attrs and tag not in ("body", "html")
            else (False, False)
        )
        is_boilerplate |= (
            tag in _SKIPPED_TAGS
            or tag in _BOILERPLATE_TAGS
            and not (tag == "header" and in_article)
        )
        # By HTML convention, a nested `<article>` is a comment on the outer article.
        is_boilerplate |= tag == "article" and in_article and bool(self.blocks)
        is_boilerplate &= self.getpos() not in self._wrappers
        # `<main>` counts as content even inside a skipped element.
        element = _Element(
            tag,
            parent,
            style=attrs.get("class"),
            skipped=is_boilerplate or parent.skipped and tag != "main",
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        element.in_link = parent.in_link or tag == "a" and "href" in attrs
        if is_content or tag in ("article", "main"):
            element.bonus = _CONTENT_BONUS
        if is_boilerplate and tag in _WRAPPER_TAGS:
            self._boxes[self.getpos()] = element
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _leave(self, tag: str) -> None:
        while True:
            element = self._current
            if element is element.block:
                self._end_block()
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            paragraph = self._current.block
            if paragraph.tag not in _PARAGRAPH_TAGS:
                paragraph = _Element("p", paragraph)
                self.elements.append(paragraph)
            paragraph.chars += len(text)
            paragraph.link_chars += min(self._link_chars, len(text))
            self.blocks.append((paragraph, text))
        self._parts, self._link_chars, self._after_break = [], 0, False


def _classify_attributes(
    attrs: dict[str, str | None], in_article: bool
) -> tuple[bool, bool]:
    """Return `(is_boilerplate, is_content)` based on an element's attributes."""
    style = (attrs.get("style") or "").replace(" ", "").lower()
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return True, False
    is_boilerplate = is_content = False
    for name in " ".join(
        attrs.get(attr) or "" for attr in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if words and words[0] not in _MODIFIER_KEYWORDS:
            is_boilerplate |= (
                not _BOILERPLATE_KEYWORDS.isdisjoint(words)
                or "header" in words
                and not in_article
            )
            is_content |= not _CONTENT_KEYWORDS.isdisjoint(words)
    return is_boilerplate, is_content


def extract_main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, one per line, separated by blank lines."""
    page = _PageParser(html)
    if wrapper_positions := page.wrappers():
        page = _PageParser(html, wrapper_positions)
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    for ancestor, text in page.blocks:
        points = (
            min(len(text) / _SENTENCE_CHARS, 1)
            + sum(map(text.count, ",，、،"))
            + min(len(text) / 100, 3)
        )
        ancestor.parent.own_points += points
        for weight in _ANCESTOR_WEIGHTS:
            if (ancestor := ancestor.parent) is None:
                break
            ancestor.points += weight * points

    best = max(page.elements, key=lambda element: element.score)
    if (top_score := best.score) <= 0:
        return ""
    # A section, list or blockquote may outscore the article that contains it.
    best = best.article or best
    while best.parent and (
        best.parent.chars == best.chars or best.tag in ("blockquote", "dl", "ol", "ul")
    ):
        best = best.parent
    _keep_siblings(
        [element for element in page.elements if element.parent is best.parent],
        best,
        top_score,
    )
    for element in page.elements[1:]:
        element.kept |= element.parent.kept and not element.is_menu
    return "\n\n".join(text for paragraph, text in page.blocks if paragraph.kept)


def _keep_siblings(siblings: list[_Element], best: _Element, top_score: float) -> None:
    """Mark as kept the best container, the siblings that continue it, and headings and short blocks between them."""

    def has_same_tag_and_class(sibling: _Element) -> bool:
        return (sibling.tag, sibling.style) == (best.tag, best.style)

    def is_continuation(sibling: _Element) -> bool:
        if sibling.tag in _PARAGRAPH_TAGS:
            return best.tag != "article" and sibling.chars >= _PARAGRAPH_CHARS
        # Count only direct child paragraphs, because comments and teasers each have their own container.
        threshold = max(
            _SIBLING_SHARE * top_score,
            0 if has_same_tag_and_class(sibling) else _STRANGER_POINTS,
        )
        return (
            sibling.own_points * (1 - sibling.link_density) >= threshold
            and sibling.chars >= _PARAGRAPH_CHARS
        )

    candidates = [
        sibling
        for sibling in siblings
        if sibling is best or sibling.link_density <= _PROSE_LINK_DENSITY
    ]
    content_indices = {
        i
        for i, sibling in enumerate(candidates)
        if sibling is best or is_continuation(sibling)
    }
    content_range = range(min(content_indices), max(content_indices))
    for i, sibling in enumerate(candidates):
        fills_gap = i in content_range and (
            sibling.tag in _PARAGRAPH_TAGS or has_same_tag_and_class(sibling)
        )
        sibling.kept = i in content_indices or fills_gap or sibling.tag == "h1"


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the extracted article `text` for each row of `page_id`, `url` and `html`.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Malformed
    markup is parsed on a best-effort basis. The text is empty if the page is null, empty or contains only
    boilerplate and links. Ties between containers go to the first in document order. Ids and URLs are passed
    through unchanged, so they may be null or duplicated.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html) for html in htmls.to_pylist()], pa.string()
        )

    return pages.select(
        "page_id", "url", extract_text_udf(sanitize_text("html")).alias("text")
    )
