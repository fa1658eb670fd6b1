"""Wrapper induction with union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, VLDB 2001).

Each page is first parsed into the most specific template that matches it, collapsing consecutive similar blocks
into a repeated group. Two templates are generalised by aligning their nodes: aligned texts merge into one slot,
and a node present on only one side becomes optional.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import repeat
from operator import attrgetter

import xxhash

from footfall.llm.markup import CLOSE_TOKEN, TextBlock, tokenize_html

TEXT_SLOT = "#text"

# Maximum number of blocks in one repetition of a group.
MAX_REPEAT_PERIOD = 4

# Generic layout tags do not identify a block, so without a class it is keyed by its leading tokens.
PLAIN_TAGS = frozenset("center div ol section table tbody td tr ul".split())

# Size of the bottom-k sketch of distinct text hashes used to estimate a slot's variety.
SKETCH_SIZE = 32


@dataclass(eq=False)
class TemplateNode:
    """A text slot, or a block with child nodes in ``parts``. Nodes are aligned by ``key``.

    Adjacent ``repeated`` nodes form one group if the later is ``tied`` to the earlier. ``seen`` counts occurrences,
    and ``chars`` and ``link_chars`` total a slot's text. ``sketch`` maps each text hash to the only page containing
    it, or to None if several do. In a single-page template, ``texts`` holds a slot's (position, text) pairs.
    """

    label: str
    key: str
    parts: list[TemplateNode]
    chars: int = 0
    link_chars: int = 0
    seen: int = 1
    optional: bool = False
    repeated: bool = False
    tied: bool = False
    sketch: dict[str, str | None] | None = None
    texts: list[tuple[int, str]] | None = None

    @classmethod
    def of_page(cls, html: str) -> TemplateNode:
        """Parse a single page into a template."""
        stack = [cls("", "", [])]
        for position, token in enumerate(tokenize_html(html)):
            if token is CLOSE_TOKEN:
                block = stack.pop()
                if block.parts:
                    block.key = (
                        block.opening() if block.label in PLAIN_TAGS else block.label
                    )
                    stack[-1].append(block)
            elif isinstance(token, TextBlock):
                slot = cls(
                    TEXT_SLOT,
                    TEXT_SLOT,
                    [],
                    len(token.content),
                    token.link_chars,
                    texts=[(position, token.content)],
                )
                stack[-1].append(slot)
            else:
                stack.append(cls(token, token, []))
        return stack[0]

    def opening(self) -> str:
        """Return the label path to the first text slot, ending in ``#link`` if that slot is mostly link text."""
        if self.parts:
            return f"{self.label} {self.parts[0].opening()}"
        return "#link" if 2 * self.link_chars > self.chars else TEXT_SLOT

    def is_like(self, other: TemplateNode) -> bool:
        """Return whether two siblings repeat the same pattern. Unrelated ``div`` blocks may share a CSS class."""
        return self.key == other.key and (
            not self.key.startswith("div.") or self.opening() == other.opening()
        )

    def append(self, child: TemplateNode) -> None:
        """Append a child, merging the trailing children into the preceding ones if they repeat them."""
        children = self.parts
        children.append(child)
        for period in range(1, min(MAX_REPEAT_PERIOD, len(children) // 2) + 1):
            if children[-1 - period].key != child.key:
                continue
            pairs = list(zip(children[-2 * period :], children[-period:]))
            if all(earlier.is_like(later) for earlier, later in pairs):
                for index, (earlier, later) in enumerate(pairs):
                    earlier.absorb(later)
                    earlier.repeated, earlier.tied = True, earlier.tied or index > 0
                del children[-period:]
                return

    def absorb(self, other: TemplateNode) -> None:
        """Merge ``other`` into this node, generalising it to match both. ``other`` must not be reused."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.tied |= other.tied
        self.seen += other.seen
        if self.label == TEXT_SLOT:
            self._absorb_slot(other)
            return
        pairs, self.parts = align_nodes(self.parts, other.parts), []
        for child, other_child in pairs:
            self.parts.append(child or other_child)
            if child and other_child:
                child.absorb(other_child)
            else:
                self.parts[-1].optional = True

    def _absorb_slot(self, other: TemplateNode) -> None:
        self.chars += other.chars
        self.link_chars += other.link_chars
        if self.texts:
            self.texts += other.texts
            return
        for text_hash, page_hash in other.sketch.items():
            if self.sketch.setdefault(text_hash, page_hash) != page_hash:
                self.sketch[text_hash] = None
        for text_hash in sorted(self.sketch)[SKETCH_SIZE:]:
            del self.sketch[text_hash]

    def sketched(self) -> TemplateNode:
        """Replace texts with sketches. Pages are fingerprinted by their two longest texts so duplicates count once."""
        slots = [node for node in self.walk() if node.texts]
        page_hash = _hash_text(
            "".join(
                sorted([text for slot in slots for _, text in slot.texts], key=len)[-2:]
            )
        )
        for slot in slots:
            min_hashes = sorted({_hash_text(text) for _, text in slot.texts})[
                :SKETCH_SIZE
            ]
            slot.sketch, slot.texts = dict.fromkeys(min_hashes, page_hash), None
        return self

    @property
    def variety(self) -> float:
        """The fraction of a slot's distinct texts unique to one page: near 1 for content, near 0 for boilerplate."""
        return (
            sum(map(bool, self.sketch.values())) / len(self.sketch)
            if self.sketch
            else 1.0
        )

    def walk(self) -> list[TemplateNode]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.parts
        return nodes

    def shape(self) -> str:
        """Return a structural signature of the node keys and their nesting."""
        return "".join([f"{node.key}({len(node.parts)})" for node in self.walk()])

    def expression(self) -> str:
        """Render this node's children as a regular expression."""
        groups: list[list] = []
        for child in self.parts:
            pattern = (
                TEXT_SLOT
                if child.label == TEXT_SLOT
                else f"<{child.label}>{child.expression()}</>"
            )
            pattern = f"({pattern})?" if child.optional else pattern
            if child.tied and groups:
                groups[-1] = [groups[-1][0] + pattern, True]
            else:
                groups.append([pattern, child.repeated])
        return "".join(
            f"({pattern})+" if repeated else pattern for pattern, repeated in groups
        )

    def to_json(self) -> str:
        """Serialise a sketched template to JSON."""
        get_fields = attrgetter(*self.__dataclass_fields__)
        return json.dumps(
            self, default=get_fields, separators=(",", ":"), sort_keys=True
        )

    @classmethod
    def from_json(cls, text: str) -> TemplateNode:
        def build_node(label: str, key: str, children: list, *fields) -> TemplateNode:
            return cls(label, key, [build_node(*child) for child in children], *fields)

        return build_node(*json.loads(text))


def align_nodes(
    left: list[TemplateNode], right: list[TemplateNode]
) -> list[tuple[TemplateNode | None, TemplateNode | None]]:
    """Align two node lists by key, preserving order. Unmatched nodes are paired with None."""
    left_keys = [node.key for node in left]
    right_keys = [node.key for node in right]
    if left_keys == right_keys:
        return list(zip(left, right))
    if len(left) < len(right):
        return [
            (left_node, right_node)
            for right_node, left_node in align_nodes(right, left)
        ]
    # Fast path: the shorter list is usually a subsequence of the longer, so only optional nodes need skipping.
    pairs, unmatched = [], right[::-1]
    for node in left:
        pairs.append(
            (
                node,
                (
                    unmatched.pop()
                    if unmatched and unmatched[-1].key == node.key
                    else None
                ),
            )
        )
    if not unmatched:
        return pairs
    pairs = []
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        left_span = left[left_start:left_end]
        right_span = right[right_start:right_end]
        pairs += (
            zip(left_span, right_span)
            if opcode == "equal"
            else [*zip(left_span, repeat(None)), *zip(repeat(None), right_span)]
        )
    return pairs


def _hash_text(text: str) -> str:
    return xxhash.xxh3_64_hexdigest(text.encode())[:10]
