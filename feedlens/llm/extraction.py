"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestor containers
with decreasing weight. A container's score is discounted by its link density. The top-scoring container is
kept, along with any siblings that appear to continue the same article.

Pages are independent, so this runs in a single pass without a shuffle. Time and memory are linear in page
size, regardless of tree depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import computed

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "figcaption",
    "caption",
    "address",
    "summary",
}
# These tags group paragraphs within an article. Scores propagate through them unchanged.
STRUCTURAL_TAGS = set(
    "ul ol li dl dt dd table thead tbody tfoot tr blockquote figure hgroup details".split()
)
CONTAINER_TAGS = set("div section article main center td th fieldset".split())
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
BLOCK_TAGS = PARAGRAPH_TAGS | STRUCTURAL_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
FORM_CONTROL_TAGS = {"button", "select", "textarea"}
NON_TEXT_TAGS = FORM_CONTROL_TAGS | set(
    "script style title noscript template iframe object svg canvas audio video".split()
)
UNTRACKED_TAGS = set(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)

# A start tag implicitly closes an open element from the first set, unless one from the second is open inside it.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
}

# Tokens matched against class names, ids and roles.
ARTICLE_NAMES = {"article", "post", "entry", "story"}
CONTENT_NAMES = ARTICLE_NAMES | {"main", "content"}
COMMENT_NAMES = set(
    "comment comments commentlist replies reply respond discussion disqus".split()
)
BOILERPLATE_NAMES = COMMENT_NAMES | set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead
    footer foot contentinfo copyright sidebar side aside complementary widget related recommended share sharing
    social cookie cookies consent gdpr notice alert alertdialog banner popup modal dialog overlay newsletter
    subscribe signup login search ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored
    promo""".split()
)
ADVERT_LABELS = {
    "advertisement",
    "sponsored",
    "anzeige",
    "werbung",
    "publicité",
    "publicidad",
}
STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{20,})")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
MIN_PARAGRAPH_LENGTH = 25
TITLE_BONUS = 10
MARKUP_BONUS = 25
OUTSIDE_MARKUP_WEIGHT = 0.25
MIN_SIBLING_SCORE = 8
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY = 0.33
MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines; ``<br>`` also ends a block. Null, empty and boilerplate-only pages yield an empty string.
    Malformed HTML is parsed on a best-effort basis. No rows are dropped; existing output columns are overwritten.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_page_text(html.as_py()) for html in batch], pa.string()
            )

    text_df = (
        pages.drop("text", "n_chars")
        .withColumn("text", computed(extract_batches, "string", "html"))
        .drop("html")
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element. Counts cover all non-boilerplate text in its subtree."""

    tag: str
    parent: _Element | None = None
    names: frozenset[str] = frozenset()
    depth: int = 0
    silent: bool = False
    linked: bool = False
    in_article: bool = False
    clutter: bool = False
    kept: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    landmarks: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.link_chars / max(self.chars, 1), 1)

    @property
    def marked(self) -> bool:
        return self.tag in ("article", "main") or not self.names.isdisjoint(
            CONTENT_NAMES
        )

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


class _Page(HTMLParser):
    """Parse a page into block-level ``elements`` in document order and ``blocks`` of (element, text) pairs."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.block = _Element("body")
        self.elements, self.open, self.blocks = [self.block], [self.block], []
        self.depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self.pieces, self.link_chars = [], 0
        # HTMLParser rejects unknown marked sections, which browsers treat as comments.
        html = html.removeprefix("\ufeff").replace("<![", "<!-[")
        self.feed(
            LONG_CHARREF_PATTERN.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
            )
            + "\n"
        )
        # An unterminated tag or comment contains no text, and close() would rescan it from every angle bracket.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNTRACKED_TAGS:
            if tag in ("br", "hr") and not self.open[-1].silent:
                self._end_block()
            return
        is_block = tag in BLOCK_TAGS
        if (
            is_block
            and (self.block.tag == "p" or self.block.tag in HEADING_TAGS)
            and self.open[-1].tag not in NON_TEXT_TAGS
        ):
            self._close(self.block.depth)
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close(depth)
        attributes, enclosing = dict(attrs), self.open[-1]
        element = _Element(
            tag, self.block, _extract_name_tokens(attributes), len(self.open)
        )
        element.linked = enclosing.linked or (tag == "a" and "href" in attributes)
        element.in_article = enclosing.in_article or tag == "article"
        element.clutter = _is_boilerplate(element) and not self._innermost(
            {"pre", "code"}
        )
        element.silent = (
            enclosing.silent
            or tag in NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (element.clutter and not is_block)
        )
        if is_block and not enclosing.silent:
            self._end_block()
            self.block = element
            self.elements.append(element)
        self.open.append(element)
        self.depths[tag].append(element.depth)

    def handle_endtag(self, tag: str) -> None:
        depth = self.depths[tag][-1]
        if depth and (tag in BLOCK_TAGS or depth > self.block.depth):
            self._close(depth)
        elif tag == "p" and not self.open[-1].silent:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) * self.open[-1].linked

    def _innermost(self, tags: set[str]) -> int:
        return max(self.depths[tag][-1] for tag in tags)

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            if element is self.block:
                self._end_block()
                self.block = element.parent

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not (
            self.block.tag in CONTAINER_TAGS and text.lower() in ADVERT_LABELS
        ):
            self.blocks.append((self.block, text))
            self.block.blocks += 1
            self.block.chars += len(text)
            self.block.link_chars += self.link_chars
        self.pieces, self.link_chars = [], 0


def _extract_name_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    raw_names = " ".join(
        value
        for name in ("class", "id", "role", "itemprop")
        if (value := attributes.get(name))
    )
    return frozenset(
        map(
            str.lower,
            NAME_TOKEN_PATTERN.findall(STATE_CLASS_PATTERN.sub("", raw_names)),
        )
        if raw_names
        else ()
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_style_match = HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style_match)
    )


def _is_boilerplate(element: _Element) -> bool:
    """Return whether the tag or name tokens indicate boilerplate. Article headers hold the title and are exempt."""
    indicators = element.names & BOILERPLATE_NAMES | {element.tag} & BOILERPLATE_TAGS
    if not indicators or element.tag == "main" or element.tag in HEADING_TAGS:
        return False
    parent = element.parent
    in_article_context = (
        element.in_article
        or parent.tag == "main"
        or (element.names | parent.names) & ARTICLE_NAMES
    )
    return bool(indicators - {"header"} if in_article_context else indicators)


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(html)
    _accumulate_text_counts(page.elements)
    blocks = [(element, text) for element, text in page.blocks if not element.clutter]
    if not blocks:
        return ""
    _propagate_scores(page.elements, blocks)
    top_candidate = max(page.elements, key=_score_container)
    while top_candidate.in_article and top_candidate.tag != "article":
        top_candidate = top_candidate.parent
    content_root = top_candidate
    while content_root.parent and content_root.parent.blocks == top_candidate.blocks:
        content_root = content_root.parent
    for element in page.elements:
        if element is content_root:
            element.kept = (
                top_candidate.marked or top_candidate.link_density <= MENU_LINK_DENSITY
            )
        elif element.parent is content_root.parent:
            element.kept = _is_article_continuation(element, top_candidate)
        elif element.parent:
            element.kept = element is top_candidate or (
                element.parent.kept and not _is_menu(element)
            )
    return "\n".join(
        text for element, text in blocks if element.kept and content_root.kept
    )


def _accumulate_text_counts(elements: list[_Element]) -> None:
    """Aggregate counts bottom-up and propagate boilerplate flags top-down, exempting wrappers of the main article."""
    total_non_link_chars = sum(
        element.chars - element.link_chars for element in elements
    )
    for element in reversed(elements[1:]):
        element.landmarks += element.tag in ("h1", "main")
        if (
            element.clutter
            and element.landmarks
            and element.tag in ("div", "form")
            and element.blocks > 1
        ):
            wraps_page = 2 * (element.chars - element.link_chars) > total_non_link_chars
            element.clutter = not (
                wraps_page
                and element.names.isdisjoint(COMMENT_NAMES | {"header", "masthead"})
            )
        if not element.clutter:
            parent = element.parent
            parent.blocks += element.blocks
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.landmarks += element.landmarks
    for element in elements[1:]:
        element.clutter |= element.parent.clutter


def _propagate_scores(
    elements: list[_Element], blocks: list[tuple[_Element, str]]
) -> None:
    """Add each paragraph's score to its nearest containers. Wrappers that add no text count as at most one level."""
    max_child_blocks: dict[_Element | None, int] = defaultdict(lambda: 1)
    for element in elements:
        if (
            element.tag not in PARAGRAPH_TAGS
            and element.tag not in STRUCTURAL_TAGS
            and not element.clutter
        ):
            max_child_blocks[element.parent] = max(
                max_child_blocks[element.parent], element.blocks
            )
    containers = {elements[0]: [elements[0]]}
    for element in elements[1:]:
        is_candidate = element.tag in CONTAINER_TAGS and (
            element.marked or element.blocks > max_child_blocks[element]
        )
        ancestors = containers[element.parent]
        containers[element] = (
            [element, *ancestors][: len(ANCESTOR_WEIGHTS)]
            if is_candidate
            else ancestors
        )

    has_article = any(
        element.in_article and element.tag == "h1" for element, _ in blocks
    )
    for element, text in blocks:
        score = (
            len(text) / 100
            + sum(map(text.count, ",،、，"))
            + (len(text) >= MIN_PARAGRAPH_LENGTH)
        )
        score += TITLE_BONUS * (element.tag == "h1" and element.link_density < 1)
        if has_article and not element.in_article:
            score *= OUTSIDE_MARKUP_WEIGHT
        wrapper = element if element.tag in CONTAINER_TAGS else element.parent
        if (
            wrapper
            and wrapper.tag in CONTAINER_TAGS
            and containers[wrapper][0] is not wrapper
        ):
            score *= ANCESTOR_WEIGHTS[1]
        for container, weight in zip(containers[element], ANCESTOR_WEIGHTS):
            container.points += score * weight


def _score_container(element: _Element) -> float:
    """Return a container's score, plus up to ``MARKUP_BONUS`` if its markup identifies it as main content."""
    return element.score + element.marked * min(MARKUP_BONUS, 2 * element.score)


def _is_menu(element: _Element) -> bool:
    return (
        element.blocks > 1
        and element.tag not in PARAGRAPH_TAGS | {"tr"}
        and element.link_density > MENU_LINK_DENSITY
    )


def _is_article_continuation(sibling: _Element, top_candidate: _Element) -> bool:
    """Return whether a sibling of the top candidate continues the article. An ``<article>`` is assumed complete."""
    if sibling.link_density > PROSE_LINK_DENSITY:
        return False
    meets_score_threshold = sibling.score >= max(
        MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * top_candidate.score
    )
    if top_candidate.tag in ("article", "main"):
        return meets_score_threshold and sibling.marked
    has_same_markup = (sibling.tag, sibling.names) == (
        top_candidate.tag,
        top_candidate.names,
    ) and (bool(top_candidate.names) or top_candidate.tag == "section")
    is_body_text = sibling.tag in PARAGRAPH_TAGS or sibling.tag in STRUCTURAL_TAGS
    contains_title = sibling.landmarks > 0 and top_candidate.landmarks == 0
    return (
        meets_score_threshold
        or has_same_markup
        or is_body_text
        or contains_title
        or sibling.marked
    )
