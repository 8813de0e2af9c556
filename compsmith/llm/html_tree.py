"""Parse possibly malformed HTML into block elements with subtree hashes."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import Self

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by their effect on text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Tokens that mark a modifier class, such as "has-comments" or "tag-social", which is ignored.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |[!?][^>]*+>?
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element or, if ``text`` is set, a text block within its parent.

    ``furniture`` flags structural boilerplate, identified mainly by tag name. ``hinted`` flags
    suspected boilerplate, identified mainly by attributes.
    """

    tag: str
    parent: Self | None
    in_main: bool = False
    in_article: bool = False
    furniture: bool = False
    hinted: bool = False
    text: str = ""
    digest: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> list[Node]:
    """Return the nodes that contain text, in document order, each with its subtree ``digest``.

    The digest covers tag names and text but excludes attributes, which vary between pages of the
    same template. An element with a single child inherits that child's digest.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_block()

    for node in reversed(builder.nodes):
        if len(node.children) == 1:
            node.digest = node.children[0]
        elif node.text or node.children:
            content = f"{node.in_main} {node.tag} {node.text or node.children}"
            node.digest = xxh3_64_intdigest(content.encode()) >> 1
        if node.digest and node.parent:
            node.parent.children.append(node.digest)
    return [node for node in builder.nodes if node.digest]


class _TreeBuilder:
    """Build nodes from tags and text. ``_stack`` holds (tag, node, skip_text) per open element."""

    def __init__(self) -> None:
        self.nodes = [Node("", None)]
        self._stack = [("", self.nodes[0], False)]
        self._open: Counter[str] = Counter()
        self._doubtful: list[Node] = []
        self._pieces: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        if not self._stack[-1][2]:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            if self._only_links and not self._open["a"]:
                self._only_links = not any(map(str.isalnum, text))

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._stack[-1][1]
            is_menu = (
                self._only_links and not parent.in_main and any(map(str.isalnum, text))
            )
            block = Node(
                parent.tag,
                parent,
                parent.in_main,
                parent.in_article,
                is_menu,
                text=text,
            )
            self.nodes.append(block)
        self._pieces, self._only_links = [], True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        _, node, skip_text = self._stack[-1]
        tokens = (
            _attribute_tokens(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        is_boilerplate = tag in _NON_CONTENT_TAGS or "[hidden]" in tokens
        has_boilerplate_hint = tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(
            tokens
        )
        if tag in _BLOCK_TAGS:
            node = self._element(
                tag, node, is_boilerplate or skip_text, has_boilerplate_hint
            )
            skip_text = False
        else:
            skip_text = (
                skip_text
                or is_boilerplate
                or (has_boilerplate_hint and not self._open["code"])
            )
        self._stack.append((tag, node, skip_text))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            open_tag, node, _ = self._stack[-1]
            if open_tag in _BLOCK_TAGS:
                self.end_block()
                if self._doubtful and self._doubtful[-1] is node:
                    self._doubtful.pop()
            self._stack.pop()
            self._open[open_tag] -= 1

    def _element(
        self, tag: str, parent: Node, is_boilerplate: bool, has_boilerplate_hint: bool
    ) -> Node:
        in_main = parent.in_main or tag in ("main", "article")
        in_article = parent.in_article or tag == "article"
        is_boilerplate = is_boilerplate or (tag == "header" and not in_main)
        node = Node(
            tag, parent, in_main, in_article, is_boilerplate, has_boilerplate_hint
        )
        self.nodes.append(node)
        if has_boilerplate_hint:
            self._doubtful.append(node)
        # Ancestors of the title or main content are layout wrappers (e.g. class="sidebar-left"),
        # so clear their boilerplate hints.
        while tag in ("h1", "main") and self._doubtful:
            self._doubtful.pop().hinted = False
        return node


def _attribute_tokens(attributes: str) -> set[str]:
    """Return the class, id and role tokens, plus ``[hidden]`` if that attribute is present."""
    tokens = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            token_lists = (re.findall("[a-z]+", part) for part in value.split())
            tokens.update(*filter(_MODIFIER_WORDS.isdisjoint, token_lists))
        elif name == "hidden":
            tokens.add("[hidden]")
    return tokens
