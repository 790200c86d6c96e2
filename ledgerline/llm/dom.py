"""A lenient HTML parser that builds a DOM tree from any input in linear time, without recursion."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

TEXT_TAG = "#text"

# Element categories from the HTML standard: void, never rendered as text, and block-level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Open elements implicitly closed by each start tag. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_DOCUMENT_TAGS = ("html", "head", "body")
# Matches a comment, tag or other markup. End of input terminates each, which avoids backtracking.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|=|[^>=]++)*+)>?
      | <[!?/][^>]*+>?
      | <\Z""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"(?=</{tag}\b)|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# References this long are not valid code points and can exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Node:
    """An element or text node. Text nodes with the same `block_no` are joined with no separator."""

    def __init__(
        self,
        tag: str,
        parent: "Node | None",
        attributes: dict[str, str],
        text: str = "",
    ):
        self.tag = tag
        self.parent = parent
        self.attributes = attributes
        self.text = text
        self.block: Node = self if tag in BLOCK_TAGS else parent.block
        self.block_no = 0
        self.children: list[Node] = []

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


class _TreeBuilder:
    def __init__(self):
        self.current = Node("body", None, {})
        self.nodes = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.unseen_depth = 0
        self.block_no = 0

    def _add(self, tag: str, attributes: dict[str, str], text: str = "") -> Node:
        node = Node(tag, self.current, attributes, text)
        node.block_no = self.block_no
        if not self.unseen_depth:
            self.current.children.append(node)
            self.nodes.append(node)
        return node

    def _close(self, tag: str) -> None:
        for node in self.current.path():
            self.open_tags[node.tag] -= 1
            self.unseen_depth -= node.tag in NON_CONTENT_TAGS
            self.block_no += node.tag in BLOCK_TAGS
            if node.tag == tag:
                self.current = node.parent
                return

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        self.block_no += tag in BLOCK_TAGS or tag == "br"
        if tag in BLOCK_TAGS and not self.unseen_depth:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (block_tag := self.current.block.tag) == "p"
                or block_tag in HEADING_TAGS
                or block_tag in tags_to_close
            ):
                self._close(block_tag)
        self.unseen_depth += tag in NON_CONTENT_TAGS
        attribute_pairs = _ATTRIBUTE.findall(raw_attributes)
        node = self._add(
            tag, {name.lower(): value.strip("\"'") for name, value in attribute_pairs}
        )
        if tag not in VOID_TAGS:
            self.open_tags[tag] += 1
            self.current = node

    def end(self, tag: str) -> None:
        self.block_no += tag in BLOCK_TAGS or tag == "br"
        if self.open_tags[tag]:
            self._close(tag)

    def text(self, raw_text: str) -> None:
        if raw_text:
            self._add(
                TEXT_TAG,
                {},
                unescape(
                    _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", raw_text)
                ),
            )


def parse(html: str) -> list[Node]:
    """Return the body and its visible descendants in document order, with HTML entities decoded."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        builder.text(html[pos : match.start()])
        (closing_slash, name, raw_attributes), pos = match.groups(""), match.end()
        tag = name.lower()
        if tag and not closing_slash:
            builder.start(tag, raw_attributes)
        if closing_slash or (tag in NON_CONTENT_TAGS and raw_attributes.endswith("/")):
            builder.end(tag)
        elif tag in _RAW_TEXT_END:
            pos = _RAW_TEXT_END[tag].search(html, pos).start()
    builder.text(html[pos:])
    return builder.nodes
