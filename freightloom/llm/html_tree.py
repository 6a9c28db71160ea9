"""A lenient HTML parser that keeps only the text a browser would render."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Element categories from the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
) | {TEXT_TAG}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# For each start tag: the open elements it implicitly closes, and the tags that bound the search.
_LISTS = {"ul", "ol", "menu", "table"}
_TABLE = {"table"}
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, _TABLE),
    "th": ({"td", "th"}, _TABLE),
    "tr": ({"tr"}, _TABLE),
    "a": ({"a"}, _TABLE),
}
_PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr li main menu nav ol p pre section table ul".split()
)
# Deeper nesting is flattened, as in browsers. No text is lost.
_MAX_DEPTH = 512

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?
      | <\Z""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _UNRENDERED_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Node:
    """An element or text node. Its subtree, including itself, is ``nodes[index:end]``."""

    tag: str
    index: int
    parent: Node | None
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    end: int = 0


def parse(page: str) -> list[Node]:
    """Parse any string into nodes in document order, starting with a root ``body`` node."""
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if markup["slash"]:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.open(tag, markup["attributes"])
        elif not markup["attributes"].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
    builder.add_text(page[position:])
    for node in reversed(builder.nodes[1:]):
        node.parent.end = max(node.parent.end, node.end)
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", 0, None, end=1)]
        self._open = self.nodes[:]
        self._open_tags = Counter()

    def add_text(self, text: str) -> None:
        if text:
            self._add(TEXT_TAG).text = html.unescape(_OVERSIZED_CHAR_REF.sub("�", text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _PARAGRAPH_CLOSING_TAGS:
            self._close_nearest({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        node = self._add(tag)
        for name, value in _ATTRIBUTE.findall(attributes):
            node.attributes.setdefault(name.lower(), value.strip("\"'"))
        is_empty = (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        )
        if not is_empty and len(self._open) < _MAX_DEPTH:
            self._open.append(node)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if (
            not self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag})
            and tag not in INLINE_TAGS
        ):
            self._add("br")

    def _add(self, tag: str) -> Node:
        index = len(self.nodes)
        self.nodes.append(Node(tag, index, self._open[-1], end=index + 1))
        return self.nodes[-1]

    def _close_nearest(
        self, tags: set | frozenset, scope_tags: set | frozenset = frozenset()
    ) -> bool:
        """Close the innermost open element in ``tags``, along with its descendants.

        The search stops at any of ``scope_tags``. Return whether an element was closed.
        """
        if not any(self._open_tags[tag] for tag in tags):
            return False
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag in scope_tags:
                break
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop().tag] -= 1
                return True
        return False
