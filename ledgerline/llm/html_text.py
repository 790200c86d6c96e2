"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Prose has many characters per tag and little link text. The element whose children have the highest
density sum is taken as the article container. The minimum density on its path to the body is the
threshold for including additional sections and for dropping link lists inside the article.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from ledgerline.llm.columns import with_struct_fields
from ledgerline.llm.dom import BLOCK_TAGS, HEADING_TAGS, TEXT_TAG, Node, parse

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr login masthead menu menubar modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_BOILERPLATE_HEADING = re.compile(
    r"\W*(\d+ )?((reader )?comments?|replies|responses|advertisement"
    r"|related( articles| links| posts| stories)?)[\W\d]*",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_STATE_CLASS = re.compile(r"(?<![\w-])(has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
_CONTAINER_TAGS = BLOCK_TAGS - _PARAGRAPH_TAGS
_LIST_CONTAINER_TAGS = _CONTAINER_TAGS - {"dd", "dt", "li", "td", "th"}
_ARTICLE_PART_TAGS = frozenset("blockquote dd dl figure li ol section ul".split())
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset("blockquote dl dt figure ol table ul".split())

# Density sum multiplier for containers that the markup identifies as article content.
MARKED_WEIGHT = 4
# Minimum fraction of the highest density sum for another container to count as article content.
MIN_PART_SHARE = 0.25


@dataclass
class _SubtreeStats:
    """Subtree statistics. Boilerplate (`is_furniture`) counts as links, so its density is zero."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    has_headline: bool = False
    in_landmark: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    peak_sum: float = 0.0


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, body_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero as links dominate."""
    if chars <= link_chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = chars / (chars - link_chars) * link_chars + body_link_ratio * chars
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return (
        chars
        / tags
        * math.log(max(inverse_link_ratio, 2), math.log(max(link_penalty, 1) + math.e))
    )


def _is_landmark(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") in (
        "article",
        "main",
    )


def _is_structural_node(node: Node) -> bool:
    """Return whether a node counts as a tag. Inline tags in a paragraph do not break up prose."""
    return node.tag in BLOCK_TAGS or (
        node.tag != TEXT_TAG and node.block.tag not in _PARAGRAPH_TAGS
    )


def _get_leading_heading(node: Node) -> Node | None:
    first_element = next(
        (child for child in node.children if child.tag != TEXT_TAG), None
    )
    return (
        first_element if first_element and first_element.tag in HEADING_TAGS else None
    )


def _extract_name_words(node: Node) -> set[str]:
    attribute_text = " ".join(
        node.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return {
        word.lower()
        for word in _NAME_WORD.findall(_STATE_CLASS.sub("", attribute_text))
    }


def _has_paragraphs(node: Node) -> bool:
    return any(child.tag in _PARAGRAPH_TAGS for child in node.children)


def _looks_like_boilerplate(node: Node, in_landmark: bool) -> bool:
    if node.tag in _BOILERPLATE_TAGS or (node.tag == "header" and not in_landmark):
        return True
    if (heading := _get_leading_heading(node)) and heading.tag != "h1":
        if _BOILERPLATE_HEADING.fullmatch(
            "".join(child.text for child in heading.children)
        ):
            return True
    if not (attributes := node.attributes):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    words = _extract_name_words(node)
    is_page_header = "header" in words and not (in_landmark or words & _ARTICLE_WORDS)
    return node.block.tag != "pre" and (
        is_page_header or bool(words & _BOILERPLATE_WORDS)
    )


def _is_article_container(node: Node) -> bool:
    """Return whether a node has an `h1` child or an article keyword in its class, id or role."""
    has_headline = any(child.tag == "h1" for child in node.children)
    return has_headline or bool(
        node.attributes and _extract_name_words(node) & _ARTICLE_WORDS
    )


class _Page:
    def __init__(self, html: str):
        self.nodes = parse(html)
        self.stats = {node: _SubtreeStats() for node in self.nodes}
        self._count_text()
        self._mark_furniture()
        self._count_links()
        self._sum_densities()

    def _upwards(self) -> Iterator[tuple[Node, _SubtreeStats, _SubtreeStats]]:
        """Yield `(node, stats, parent_stats)` bottom-up for every node except the body."""
        return (
            (node, self.stats[node], self.stats[node.parent])
            for node in self.nodes[:0:-1]
        )

    def _count_text(self) -> None:
        for node, stats, parent_stats in self._upwards():
            stats.chars += len(node.text.strip())
            stats.has_headline |= node.tag in ("h1", "main")
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags + _is_structural_node(node)
            parent_stats.has_headline |= stats.has_headline

    def _mark_furniture(self) -> None:
        """Flag boilerplate, exempting wrappers that contain the headline and most of the text."""
        total_chars = self.stats[self.nodes[0]].chars
        for node in self.nodes[1:]:
            stats = self.stats[node]
            parent_stats = self.stats[node.parent]
            stats.in_landmark = parent_stats.in_landmark or _is_landmark(node)
            is_page_wrapper = (
                stats.has_headline
                and 2 * stats.chars > total_chars
                and node.tag != "header"
            )
            stats.is_furniture = parent_stats.is_furniture or (
                node.tag != TEXT_TAG
                and not is_page_wrapper
                and _looks_like_boilerplate(node, stats.in_landmark)
            )

    def _count_links(self) -> None:
        for node, stats, parent_stats in self._upwards():
            is_link = stats.is_furniture or (
                node.tag == "a" and "href" in node.attributes
            )
            if is_link:
                stats.link_chars, stats.link_tags = stats.chars, stats.tags
            parent_stats.link_chars += stats.link_chars
            parent_stats.link_tags += stats.link_tags + (
                is_link and _is_structural_node(node)
            )

    def _sum_densities(self) -> None:
        body_stats = self.stats[self.nodes[0]]
        body_link_ratio = body_stats.link_chars / max(body_stats.chars, 1)
        for stats in self.stats.values():
            counts = stats.chars, stats.tags, stats.link_chars, stats.link_tags
            stats.density = composite_density(*counts, body_link_ratio)
        for _, stats, parent_stats in self._upwards():
            parent_stats.density_sum += stats.density
            parent_stats.peak_sum = max(
                parent_stats.peak_sum, parent_stats.density_sum, stats.peak_sum
            )

    def _densest_container(self) -> Node:
        def score_container(node: Node) -> float:
            stats = self.stats[node]
            has_article_markup = stats.in_landmark or _is_article_container(node)
            return stats.density_sum * (MARKED_WEIGHT if has_article_markup else 1)

        best = max(
            (node for node in self.nodes if node.tag in _CONTAINER_TAGS),
            key=score_container,
        )
        while nested_article := self._framed_article(best):
            best = nested_article
        return best

    def _framed_article(self, wrapper: Node) -> Node | None:
        """Return the child of a layout wrapper that contains the article, if any.

        Many small elements can make their parent outscore a short article. Such a wrapper has no
        paragraphs as direct children.
        """
        if _has_paragraphs(wrapper):
            return None
        density_sum = self.stats[wrapper].density_sum
        candidates = [
            (child, stats)
            for child in wrapper.children
            if (stats := self.stats[child]).density
        ]
        headline_children = (
            child
            for child, stats in candidates
            if stats.has_headline
            and (stats.peak_sum >= MIN_PART_SHARE * density_sum or _is_landmark(child))
        )
        dense_children = (
            child
            for child, stats in candidates
            if _has_paragraphs(child) and 2 * stats.peak_sum > density_sum
        )
        return next(chain(headline_children, dense_children), None)

    def _continuations(
        self, node: Node, threshold: float, min_density_sum: float
    ) -> Iterator[Node]:
        """Yield the siblings of an article node that also belong to the article."""
        parent = node.parent
        in_article = (
            node.tag in _ARTICLE_PART_TAGS
            or _is_article_container(parent)
            or _get_leading_heading(parent)
        )
        tag_and_class = node.tag, node.attributes.get("class")
        for sibling in parent.children:
            stats = self.stats[sibling]
            is_similar = (sibling.tag, sibling.attributes.get("class")) == tag_and_class
            is_dense = stats.density >= threshold and stats.peak_sum >= min_density_sum
            is_content = (
                (is_similar or is_dense or sibling.tag in _PROSE_TAGS)
                if in_article
                else (is_similar and is_dense)
            )
            if is_content and sibling is not node:
                yield sibling

    def article_texts(self) -> Iterator[Node]:
        best = self._densest_container()
        threshold = min(self.stats[node].density for node in best.path())
        min_density_sum = MIN_PART_SHARE * self.stats[best].density_sum
        content_nodes = {best}
        for node in best.path():
            if node.tag == "article":
                content_nodes = {node}
                break
            if node.parent:
                content_nodes.update(
                    self._continuations(node, threshold, min_density_sum)
                )
        for node in self.nodes:
            stats = self.stats[node]
            is_link_list = (
                node.tag in _LIST_CONTAINER_TAGS
                and stats.density < threshold
                and 2 * stats.link_chars > stats.chars
            )
            if stats.is_furniture or is_link_list:
                content_nodes.discard(node)
            elif node.parent in content_nodes:
                content_nodes.add(node)
                if node.tag == TEXT_TAG:
                    yield node


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, joined with whitespace normalized."""
    blocks = groupby(_Page(html).article_texts(), key=lambda node: node.block_no)
    return " ".join(
        " ".join(
            "".join(node.text for node in text_nodes) for _, text_nodes in blocks
        ).split()
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract `text` from each row's full-page `html`, removing menus, notices, ads and comments.

    Null or empty HTML and pages with no article produce an empty string. Unclosed and truncated
    tags are tolerated, and density ties go to the first container. Rows are processed independently
    with no shuffle. Other columns pass through, and an existing `text` column is replaced.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (html.as_py() or b"").decode("utf-8-sig", "replace") for html in html_batch
        )
        return pa.array(map(main_text, decoded), pa.string())

    return with_struct_fields(
        pages, struct(extract(col("html").cast("binary")).alias("text"))
    )
