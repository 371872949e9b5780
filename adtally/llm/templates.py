"""Infer a host's template from its equivalence classes, and use it to extract a page's main text.

Tokens that a template emits together occur equally often on every page, so they share an occurrence
vector (Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003).
"""

from collections import Counter, defaultdict
from typing import NamedTuple

from adtally.llm.markup import CONTAINER_TAGS, ROOT_TOKEN, TEXT_TAG, Node

# Minimum page count for a line to be template text. Two or three articles can share one by chance.
_MIN_TEXT_PAGES = 4

# Weight of repeated text in a slot's size, relative to text that is unique to a page.
_REPEATED_WEIGHT = 0.02

# The article is the first slot after the headline with at least this share of the largest slot's size.
_MIN_SLOT_SHARE = 0.25

# A list is treated as a menu if its link density exceeds this threshold.
_MENU_LINK_SHARE = 0.9


class Role(NamedTuple):
    """A token's role in a template.

    The token belongs to class ``class_no``, which is nested in ``outer_class``. For a container,
    ``slot_chars`` is the average length of page-specific text in its slot, and ``stock`` is true if
    most of its text is repeated across pages.
    """

    token: int
    class_no: int
    outer_class: int
    slot_chars: float
    stock: bool


Template = dict[int, Role]


def _nearest_containers(nodes: list[Node]) -> list[int]:
    """Return the index of each node's nearest container, which may be the node itself."""
    slots = []
    for index, node in enumerate(nodes):
        slots.append(index if node.tag in CONTAINER_TAGS else slots[node.parent])
    return slots


def _count_prose_chars(nodes: list[Node], node: Node) -> int:
    """Count a text node's characters, excluding boilerplate and links. A headline counts as 1."""
    if node.tag != TEXT_TAG or node.furniture:
        return 0
    return 1 if nodes[node.parent].tag == "h1" else node.chars - node.link_chars


def count_tokens(nodes: list[Node]) -> list[list[int]]:
    """Return ``[token, parent token, slot token, is_text, count, prose chars]`` per distinct token."""
    rows = {}
    for node, slot in zip(nodes, _nearest_containers(nodes), strict=True):
        if node.token not in rows:
            parent = nodes[node.parent].token
            rows[node.token] = [
                node.token,
                parent,
                nodes[slot].token,
                node.tag == TEXT_TAG,
                0,
                0,
            ]
        rows[node.token][4] += 1
        if prose_chars := _count_prose_chars(nodes, node):
            rows[node.token][5] += prose_chars
            rows[nodes[slot].token][5] += prose_chars
    return [*rows.values()]


def nest_classes(classes: list[dict]) -> list[Role]:
    """Build a template's roles from equivalence classes, each with ``pages`` and ``tokens``.

    A valid class is nested entirely within one position of another, so a class that spans several
    positions is split. Text belongs to a class only if it descends from one of that class's own
    elements. Otherwise it is content that happens to repeat, such as an article published twice.
    """
    children = defaultdict(list)
    repeated_chars_by_slot = Counter()
    for vector_id, equivalence_class in enumerate(classes):
        for token in equivalence_class["tokens"]:
            parent = None if token["token"] == ROOT_TOKEN else token["parent"]
            children[parent].append(
                token | {"vector": vector_id, "pages": equivalence_class["pages"]}
            )
            repeated_chars_by_slot[token["slot"]] += (
                token["prose"] if token["is_text"] else 0
            )
    roles, class_ids = [], {}
    stack = [(root, -1, {}) for root in children[None]]
    while stack:
        token, outer_class, enclosing = stack.pop()
        vector_id = token["vector"]
        if token["is_text"] and (
            vector_id not in enclosing or token["pages"] < _MIN_TEXT_PAGES
        ):
            continue
        if vector_id not in enclosing:
            nested_class = (
                class_ids.setdefault((vector_id, outer_class), len(class_ids)),
                outer_class,
            )
            enclosing = enclosing | {vector_id: nested_class}
        repeated_chars = repeated_chars_by_slot[token["token"]]
        size = (token["prose"] - (1 - _REPEATED_WEIGHT) * repeated_chars) / token[
            "pages"
        ]
        roles.append(
            Role(
                token["token"],
                *enclosing[vector_id],
                size,
                2 * repeated_chars > token["prose"],
            )
        )
        stack += [
            (child, enclosing[vector_id][0], enclosing)
            for child in children[token["token"]]
        ]
    return roles


class _Page:
    """A page matched against its host's template, which may be empty."""

    def __init__(self, nodes: list[Node], template: Template) -> None:
        self.nodes = nodes
        self.template = template
        self.slots = _nearest_containers(nodes)
        self.texts = [
            index
            for index, node in enumerate(nodes)
            if node.tag == TEXT_TAG and not node.furniture
        ]
        self.fixed = {index for index in self.texts if nodes[index].token in template}
        headings = (
            index for index in self.texts if nodes[nodes[index].parent].tag == "h1"
        )
        self.headline = next(
            (index for index in headings if index not in self.fixed), None
        )

    def _ancestry(self, index: int) -> list[int]:
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _slot_sizes(self) -> dict[int, float]:
        """Return each container's host-wide average text size, falling back to its size on this page."""
        local_sizes = Counter()
        for index in self.texts:
            local_sizes[self.slots[index]] += _count_prose_chars(
                self.nodes, self.nodes[index]
            )
        return {
            index: (
                role.slot_chars
                if (role := self.template.get(node.token))
                else local_sizes[index]
            )
            for index, node in enumerate(self.nodes)
            if node.tag in CONTAINER_TAGS and not node.furniture
        }

    def _is_list(self, siblings: list[int]) -> bool:
        """Return whether same-kind siblings are a repeating template part, not separate fixed ones."""
        roles = [self.template.get(self.nodes[index].token) for index in siblings]
        classes = {role and role.class_no for role in roles}
        return len(classes) > 1 or self.nodes[siblings[0]].tag == "section"

    def main_slots(self) -> list[int]:
        """Return the container that holds the article, or the same-kind siblings it spans."""
        sizes = self._slot_sizes()
        sibling_groups = defaultdict(list)
        for index in sizes:
            sibling_groups[self.nodes[index].parent, self.nodes[index].kind].append(
                index
            )
        candidates = []
        for siblings in sibling_groups.values():
            group_sizes = [sizes[index] for index in siblings]
            if len(siblings) > 1 and (
                self._is_list(siblings) or 2 * max(group_sizes) < sum(group_sizes)
            ):
                candidates.append((siblings, max(*group_sizes, sum(group_sizes) / 2)))
            else:
                candidates += [([index], sizes[index]) for index in siblings]
        largest, max_size = max(candidates, key=lambda candidate: candidate[1])
        if self.headline is None:
            return largest if max_size else []
        headline_slot = self.slots[self.headline]
        after_headline = [
            indices
            for indices, size in candidates
            if size >= _MIN_SLOT_SHARE * max_size
            and (headline_slot in indices or indices[-1] > self.headline)
        ]
        return min(after_headline, default=largest)

    def _is_inset(self, node: Node, has_caption: bool) -> bool:
        """Return whether an element inside the article is a menu or a template-generated box."""
        if node.tag in ("ol", "ul"):
            return node.link_chars > _MENU_LINK_SHARE * node.chars
        if node.tag not in CONTAINER_TAGS or node.tag == "td":
            return False
        role = self.template.get(node.token)
        return (
            has_caption or bool(role and role.stock) or 2 * node.link_chars > node.chars
        )

    def blocks(self, main_slots: list[int]) -> list[str]:
        """Return the headline and the text of the main slots or their enclosing article element."""
        nodes, ancestors = self.nodes, self._ancestry(main_slots[0])
        scope = {
            next(
                (index for index in ancestors if nodes[index].tag == "article"),
                main_slots[0],
            ),
            *main_slots,
        }
        ancestors = {*ancestors, *main_slots, *self._ancestry(self.headline or 0)}
        captioned_slots = {self.slots[index] for index in self.fixed}
        for index, node in enumerate(nodes):
            if node.parent not in scope or node.furniture or index in self.fixed:
                continue
            if index in ancestors or not self._is_inset(node, index in captioned_slots):
                scope.add(index)
        scope.add(self.headline)
        return [nodes[index].text for index in self.texts if index in scope]


def main_text(nodes: list[Node], template: Template) -> tuple[str, bool]:
    """Return a page's article text and whether it was located using the template.

    Template text is excluded, as are inset boxes that have a template caption or consist mostly of
    repeated text or links. If the main slot itself is mostly repeated text, the host contains only
    duplicates of one article, so its template is unreliable and the page is processed without it.
    """
    page = _Page(nodes, template)
    if not (main_slots := page.main_slots()):
        return "", False
    role = template.get(nodes[main_slots[0]].token)
    if role and role.stock:
        return main_text(nodes, {})
    return "\n".join(page.blocks(main_slots)), role is not None
