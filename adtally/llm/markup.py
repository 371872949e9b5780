"""Parse possibly malformed HTML into a flattened tree of block elements and text blocks.

Each node gets a token: a hash of its path from the root. A given part of a site's template has the
same token on every page, while identical text in a menu and in an article gets different tokens.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

ROOT_TOKEN = 0
TEXT_TAG = "#text"

# Layout elements that divide a page into sections.
CONTAINER_TAGS = frozenset(
    "#root article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)

# Other elements that delimit a text block.
_FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 legend li ol p pre "
    "summary table th tr ul".split()
)

_BLOCK_TAGS = CONTAINER_TAGS | _FLOW_TAGS

# Void elements, and wrappers that carry no useful structure.
_IGNORED_TAGS = frozenset(
    "area base col embed head html img input link meta param source tbody tfoot thead track "
    "wbr".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | [!?][^>]*>?
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# False positives for the boilerplate keywords: auto-generated names and an article's own header.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?i)\b[a-z]*\d+[a-z]\w*|(?:article|entry|post|story)[-_]*header"
)


@dataclass(slots=True)
class Node:
    """An element or a text block. ``parent`` is an index into the page's node list.

    Siblings with the same tag and class share a ``kind``. ``chars`` and ``link_chars`` count the
    text in the node's subtree. ``furniture`` flags boilerplate, and ``named`` flags nodes suspected
    of being boilerplate based only on a name, such as a class or id.
    """

    tag: str
    parent: int
    token: int
    kind: int
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    furniture: bool = False
    named: bool = False


@lru_cache(maxsize=4096)
def _read_attributes(markup: str) -> tuple[str, bool, bool]:
    """Parse attributes into (label that is stable across pages, is hidden, has boilerplate name)."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(markup)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    # Strip standalone numbers, as in "post-123", because they vary between pages.
    label = re.sub(r"(?<![A-Za-z\d])\d+", "", names[0]) if names else ""
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    words = _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", " ".join(names)))
    return label, is_hidden, not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))


def _hash_token(parent_token: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent_token) >> 1


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("#root", 0, ROOT_TOKEN, ROOT_TOKEN)]
        # Stack of open elements: (tag, enclosing block index, text is suppressed, inside a link).
        self._open = [("#root", 0, False, False)]
        self._depths = Counter()
        self._siblings = Counter()
        self._parts, self._link_chars = [], 0

    def add_text(self, raw_text: str) -> None:
        _, _, is_suppressed, in_link = self._open[-1]
        if not is_suppressed:
            self._parts.append(unescape(raw_text))
            self._link_chars += len(self._parts[-1].strip()) if in_link else 0

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block_index = self._open[-1][1]
            token = _hash_token(self.nodes[block_index].token, f" {text}")
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT_TAG, block_index, token, token, text, len(text), link_chars)
            )
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        label = ""
        is_boilerplate = False
        has_boilerplate_name = False
        if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
            label, is_boilerplate, has_boilerplate_name = _read_attributes(attributes)
        is_boilerplate = is_boilerplate or tag in _BOILERPLATE_TAGS
        if tag not in _BLOCK_TAGS:
            _, block_index, is_suppressed, in_link = self._open[-1]
            if tag == "a" or not attributes.endswith("/"):
                has_boilerplate_name = (
                    has_boilerplate_name
                    and not self._depths["pre"]
                    and not self._depths["code"]
                )
                self._open.append(
                    (
                        tag,
                        block_index,
                        is_suppressed or is_boilerplate or has_boilerplate_name,
                        in_link or tag == "a",
                    )
                )
                self._depths[tag] += 1
            return
        self.end_block()
        while (open_tag := self.nodes[self._open[-1][1]].tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.end(open_tag)
        _, block_index, is_suppressed, in_link = self._open[-1]
        if tag in ("body", "main"):
            label, has_boilerplate_name = "", False
        is_boilerplate = is_boilerplate or (
            tag == "header" and not self._depths["article"] + self._depths["main"]
        )
        token = kind = _hash_token(self.nodes[block_index].token, f"{tag}.{label}")
        if tag in CONTAINER_TAGS:
            self._siblings[block_index, kind] += 1
            token = _hash_token(kind, str(self._siblings[block_index, kind]))
        has_boilerplate_name = tag == "form" or (
            has_boilerplate_name and tag != "header"
        )
        self._open.append((tag, len(self.nodes), is_suppressed, in_link))
        self._depths[tag] += 1
        self.nodes.append(
            Node(
                tag,
                block_index,
                token,
                kind,
                furniture=is_boilerplate,
                named=has_boilerplate_name,
            )
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._depths[tag]:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Aggregate character counts up the tree and propagate the boilerplate flag to descendants.

    Boilerplate names are ignored on wrappers such as "with-sidebar" that contain the main content.
    """
    content_ancestors = set()
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        if not node.furniture:
            parent = nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            if node.tag in ("h1", "main") or index in content_ancestors:
                content_ancestors.add(node.parent)
    for index, node in enumerate(nodes):
        is_wrapper = index in content_ancestors and 2 * node.chars > nodes[0].chars
        if nodes[node.parent].furniture or (node.named and not is_wrapper):
            node.furniture = True


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, root first, skipping scripts, styles and comments."""
    builder = _TreeBuilder()
    position = int(html.startswith("\N{BOM}"))
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > position:
            builder.add_text(html[position:start])
        position = end
        _, closing_slash, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.end_block()
        elif closing_slash:
            builder.end(tag)
        else:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    _mark_boilerplate(builder.nodes)
    return builder.nodes
