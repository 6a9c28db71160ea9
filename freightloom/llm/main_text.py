"""Main content extraction from web pages using composite text density.

A node's density is its characters per tag, penalized by its proportion of links. The container
with the highest sum of child densities is the article's core. The minimum density on the path from
the body to the core is the threshold for including borderline nodes. Based on Sun, Song and Liao,
"DOM based content extraction via text density" (2011).

Density alone cannot distinguish text-heavy ads or user comments from article text, so elements
whose markup identifies them as boilerplate are removed first.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column

from freightloom.llm.html_tree import HEADING_TAGS, INLINE_TAGS, TEXT_TAG, Node, parse
from freightloom.llm.runtime import apply_text_udf

# Text content elements. All other elements are treated as layout containers.
_PROSE_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | frozenset(
        "blockquote br caption dd dl dt figcaption figure hr li ol p pre ul".split()
    )
)
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog fieldset footer form header menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply share "
    "sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Density sum multiplier for a container that holds or directly follows the page title.
_TITLE_WEIGHT = 3
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregate statistics for a node's subtree."""

    chars: int = 0
    tags: int = 0
    blocks: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False
    has_main: bool = False


def main_text(html: Column | str) -> Column:
    """Extract article text in document order, decoding HTML entities and collapsing whitespace.

    Returns an empty string for null input and for pages with only boilerplate or links. Malformed
    or truncated markup is parsed on a best-effort basis.
    """

    def extract_batch(pages: list[bytes]) -> list[str]:
        return [extract(page.decode(errors="replace")) for page in pages]

    return apply_text_udf(html, extract_batch, "string")


def extract(html: str) -> str:
    page = Page(html)
    core = page.core()
    return " ".join("".join(page.text_around(core)).split()) if core else ""


class Page:
    """A parsed HTML page with per-node text densities."""

    def __init__(self, html: str):
        self.nodes = parse(html)
        self.body = self.nodes[0]
        self._counts = _compute_subtree_stats(self.nodes)
        self._content = list(self._walk(self.body, self._is_furniture))
        self._page = self._counts[self.body]
        self._counts = _compute_subtree_stats(self._content)

    def density(self, node: Node) -> float:
        stats, page_stats = self._counts[node], self._page
        if not stats.chars:
            return 0.0
        tags = max(stats.tags, 1)
        links = max(stats.links, 1)
        link_chars = max(stats.link_chars, 1)
        link_penalty = stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
        base = math.log(
            link_penalty
            + page_stats.link_chars / page_stats.chars * stats.chars
            + math.e
        )
        return (
            stats.chars
            / tags
            * math.log(max(stats.chars / link_chars * tags / links, 1), base)
        )

    def core(self) -> Node | None:
        """Return the prose container with the highest weighted sum of child densities, if any."""
        scope = self._declared_scope()
        children_by_parent = defaultdict(list)
        for node in self._content:
            if scope.index < node.index < scope.end and self._plain_chars(node):
                children_by_parent[node.parent].append(node)
        title_blocks = {
            node
            for children in children_by_parent.values()
            for node in _find_title_blocks(children)
        } - {self.body}
        scores = {
            parent: sum(map(self.density, children))
            * (_TITLE_WEIGHT if parent in title_blocks else 1)
            for parent, children in children_by_parent.items()
            if parent.tag not in _PROSE_TAGS and self._holds_prose(parent, children)
        }
        return max(scores, key=scores.get, default=None)

    def _holds_prose(self, container: Node, children: list[Node]) -> bool:
        """Check whether a container has direct prose or is mostly single-paragraph wrappers."""
        wrapped_chars = sum(
            self._plain_chars(node)
            for node in children
            if self._counts[node].blocks <= 1
        )
        has_direct_prose = any(node.tag in _PROSE_TAGS for node in children)
        return has_direct_prose or 2 * wrapped_chars > self._plain_chars(container)

    def text_around(self, core: Node) -> Iterator[str]:
        """Yield text from the core and from siblings along its path that continue the article."""
        path = [core, *_ancestors(core)]
        threshold = min(map(self.density, path))
        path_child_by_parent = {node.parent: node for node in path}
        article = next((node for node in path if node.tag == "article"), core)

        def is_excluded(node: Node) -> bool:
            if node not in self._counts:
                return True
            if node.index <= core.index < node.end:
                return False
            if (
                node.tag not in INLINE_TAGS
                and 2 * self._plain_chars(node) < self._counts[node].chars
            ):
                return node.tag not in HEADING_TAGS and self.density(node) < threshold
            if (
                article.index < node.index < article.end
                or node.parent not in path_child_by_parent
            ):
                return False
            return not self._continues(
                node, path_child_by_parent[node.parent], threshold
            )

        block_ends = set()
        prev_index = 0
        for node in self._walk(self.body, is_excluded):
            if node.tag not in INLINE_TAGS:
                block_ends.add(node.end)
            if (
                node.tag not in INLINE_TAGS
                or node.index in block_ends
                or node.index > prev_index + 1
            ):
                yield " "
            yield node.text
            prev_index = node.index

    def _continues(self, node: Node, sibling: Node, threshold: float) -> bool:
        """Check whether ``node`` is in the same article as ``sibling``, which contains the core."""
        if node.parent is not self.body and node.tag in _PROSE_TAGS - INLINE_TAGS:
            return True
        if self._counts[node].has_title and not self._counts[sibling].has_title:
            return node.index < sibling.index and (
                node.tag == "h1" or node.parent is not self.body
            )
        selectors = [
            (element.tag, element.attributes.get("class"))
            for element in (node, sibling)
        ]
        is_similar = selectors[0] == selectors[1] and (
            node.tag == "section" or "class" in node.attributes
        )
        return is_similar and self.density(node) >= threshold

    def _declared_scope(self) -> Node:
        """Return the longest titled ``article``, falling back to ``main`` and then ``body``."""
        candidates = [
            node
            for node in self._content
            if node.tag != TEXT_TAG and self._plain_chars(node)
        ]
        articles = [
            node
            for node in candidates
            if node.tag == "article" and self._counts[node].has_title
        ]
        return max(
            articles or filter(_is_main, candidates),
            key=self._plain_chars,
            default=self.body,
        )

    def _is_furniture(self, node: Node) -> bool:
        attributes = node.attributes
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        name_tokens = _NAME_WORD.findall(
            f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        markers = _BOILERPLATE_WORDS.intersection(map(str.lower, name_tokens))
        markers |= _BOILERPLATE_TAGS & {node.tag} | _BOILERPLATE_ROLES & {
            attributes.get("role")
        }
        if not markers:
            return False
        # A form or a class like "has-sidebar" may wrap the page, and a header may hold the title.
        stats = self._counts[node]
        wraps_page = stats.has_title and 2 * self._plain_chars(
            node
        ) > self._plain_chars(self.body)
        is_article_header = (
            markers == {"header"}
            and stats.has_title
            and any(
                ancestor.tag == "article" or _is_main(ancestor)
                for ancestor in _ancestors(node)
            )
        )
        return not (
            stats.has_main
            or is_article_header
            or wraps_page
            and "header" not in markers
        )

    def _plain_chars(self, node: Node) -> int:
        return self._counts[node].chars - self._counts[node].link_chars

    def _walk(self, root: Node, should_skip: Callable[[Node], bool]) -> Iterator[Node]:
        """Traverse a subtree in document order, pruning skipped nodes and their descendants."""
        index = root.index
        while index < root.end:
            node = self.nodes[index]
            if should_skip(node):
                index = node.end
            else:
                yield node
                index += 1


def _find_title_blocks(children: list[Node]) -> Iterator[Node]:
    """Yield the parent and next sibling of each ``h1`` that is followed by another child."""
    for node, next_sibling in pairwise(children):
        if node.tag == "h1":
            yield from (node.parent, next_sibling)


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _ancestors(node: Node) -> Iterator[Node]:
    while node := node.parent:
        yield node


def _compute_subtree_stats(nodes: list[Node]) -> dict[Node, _SubtreeStats]:
    stats_by_node = {
        node: _SubtreeStats(chars=len(" ".join(node.text.split()))) for node in nodes
    }
    for node in reversed(nodes[1:]):
        stats = stats_by_node[node]
        parent_stats = stats_by_node[node.parent]
        if node.tag == "a" and "href" in node.attributes:
            stats.link_chars, stats.links = stats.chars, stats.links + 1
        stats.has_title |= node.tag == "h1"
        stats.has_main |= _is_main(node)
        parent_stats.chars += stats.chars
        parent_stats.tags += stats.tags + (node.tag != TEXT_TAG)
        parent_stats.blocks += stats.blocks + (node.tag not in INLINE_TAGS)
        parent_stats.link_chars += stats.link_chars
        parent_stats.links += stats.links
        parent_stats.has_title |= stats.has_title
        parent_stats.has_main |= stats.has_main
    return stats_by_node
