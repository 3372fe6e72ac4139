"""Parse HTML pages into compact slot trees and align them.

A slot represents a block element merged with its matching siblings, so pages from the same site
have the same tree regardless of how many paragraphs or menu items they contain. A site's wrapper
(template) is the union of its page trees, with text length and variability statistics per slot.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd caption figcaption address".split()
)
GROUPING_TAGS = frozenset(
    "ul ol dl blockquote figure thead tbody tfoot section details".split()
)
LAYOUT_TAGS = frozenset(
    "div table tr td th center main article summary hgroup fieldset".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select label noscript template svg iframe "
    "object video audio canvas".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BLOCK_TAGS = PROSE_TAGS | GROUPING_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
_INLINE_BOILERPLATE_TAGS = frozenset(
    "button select label noscript template svg".split()
)
_IGNORED_TAGS = VOID_TAGS | {"html", "head", "body"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate non-article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_PAGE_SPECIFIC_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)-\S*|[-_]\d{3,}\b")
_MAX_DEPTH = 100
_SKETCH_SIZE = 24


@dataclass(eq=False)
class Slot:
    """A node in a page tree or site wrapper.

    ``variants`` is a k-minimum-values sketch of the slot's non-link text, used for distinct counts.
    ``constant`` holds the hashes of the text blocks it contained on every page. ``blocks`` holds
    (page position, text) tuples and is only populated for page trees.
    """

    tag: str
    label: str
    chrome: bool = False
    pages: int = 1
    instances: int = 0
    block_count: int = 0
    chars: int = 0
    link_chars: int = 0
    variants: list[int] = field(default_factory=list)
    constant: list[int] = field(default_factory=list)
    children: list[Slot] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def distinct_texts(self) -> float:
        """Return the distinct text count: exact until the sketch is full, then estimated."""
        if len(self.variants) < _SKETCH_SIZE:
            return len(self.variants)
        return min(self.pages, (_SKETCH_SIZE - 1) * 2**32 / self.variants[-1])

    def as_lists(self) -> list:
        """Serialize the tree to JSON-compatible nested lists, omitting text blocks."""
        counts = (
            self.pages,
            self.instances,
            self.block_count,
            self.chars,
            self.link_chars,
        )
        children = [child.as_lists() for child in self.children]
        return [
            self.tag,
            self.label,
            self.chrome,
            *counts,
            self.variants,
            self.constant,
            children,
        ]

    @classmethod
    def from_lists(cls, serialized: list) -> Slot:
        """Deserialize a tree produced by ``as_lists``."""
        return cls(
            *serialized[:-1], [cls.from_lists(child) for child in serialized[-1]]
        )


Alignment = list[tuple[Slot, Slot, "Alignment"]]


def text_hash(text: str) -> int:
    """Return the CRC32 hash used to identify a text block."""
    return zlib.crc32(text.encode())


def parse_html(html: str) -> Slot:
    """Parse any string as HTML, closing unclosed elements and ignoring unmatched end tags."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.text(text)
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(parts[-1])
    return builder.finish()


def align_trees(left: Slot, right: Slot) -> tuple[int, Alignment]:
    """Align two trees and return the match count and the nested pairs of matched slots.

    Unnamed layout elements are matched in order. All other slots have unique labels among their
    siblings and are matched by label regardless of position, since a wrapper stores a site's
    layouts in no particular order.
    """
    if not left.children or not right.children:
        return 1, []
    right_labels = {slot.label for slot in right.children}
    left_slots = [slot for slot in left.children if slot.label in right_labels]
    named = {slot.label: slot for slot in left_slots if not _is_positional(slot)}
    size, pairs = (
        _align_in_order(left_slots, right.children)
        if len(named) < len(left_slots)
        else (1, [])
    )
    matched = {right_slot for _, right_slot, _ in pairs}
    for right_slot in right.children:
        if right_slot.label in named and right_slot not in matched:
            subtree_size, child_pairs = align_trees(named[right_slot.label], right_slot)
            pairs.append((named[right_slot.label], right_slot, child_pairs))
            size += subtree_size
    return size, pairs


def _is_positional(slot: Slot) -> bool:
    return slot.tag in LAYOUT_TAGS and slot.label in (f"{slot.tag} ", f"{slot.tag} !")


def _align_in_order(left: list[Slot], right: list[Slot]) -> tuple[int, Alignment]:
    """Find the largest order-preserving alignment using simple tree matching (Yang, 1991)."""
    left_labels = {slot.label for slot in left}
    right = [slot for slot in right if slot.label in left_labels]
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    child_pairs = {}
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].label == right[j].label:
                size, pairs = align_trees(left[i], right[j])
                if size + scores[i + 1][j + 1] >= scores[i][j]:
                    scores[i][j], child_pairs[i, j] = size + scores[i + 1][j + 1], pairs

    pairs, i, j = [], 0, 0
    while scores[i][j]:
        if (i, j) in child_pairs:
            pairs.append((left[i], right[j], child_pairs[i, j]))
            i, j = i + 1, j + 1
        elif scores[i + 1][j] == scores[i][j]:
            i += 1
        else:
            j += 1
    return scores[0][0] + 1, pairs


def merge_into_wrapper(wrapper: Slot, other: Slot, pairs: Alignment) -> None:
    """Merge the statistics of ``other`` into ``wrapper`` in place, inserting unmatched slots."""
    wrapper.pages += other.pages
    wrapper.instances += other.instances
    wrapper.block_count += other.block_count
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.variants = sorted({*wrapper.variants, *other.variants})[:_SKETCH_SIZE]
    wrapper.constant = sorted(set(wrapper.constant).intersection(other.constant))
    matches = {source: (target, child_pairs) for target, source, child_pairs in pairs}
    position = 0
    for child in other.children:
        if child in matches:
            target, child_pairs = matches[child]
            merge_into_wrapper(target, child, child_pairs)
            position = max(position - 1, wrapper.children.index(target))
        else:
            wrapper.children.insert(position, child)
        position += 1


class _TreeBuilder:
    """Builds a slot tree incrementally from a page's tags and text."""

    def __init__(self):
        self.root = Slot("", "", instances=1)
        self.stack = [self.root]
        self.unnamed = [0]
        self.open = Counter()
        self.slots: dict[tuple, Slot] = {}
        self.checksums: dict[Slot, int] = {}
        self.pending: list[str] = []
        self.paused: dict[int, list[str]] = {}
        self.in_link = False
        self.place = 0

    def text(self, text: str) -> None:
        self.pending.append(unescape(text))
        if self.in_link:
            self.stack[-1].link_chars += len(self.pending[-1].strip())
        else:
            slot = self.stack[-1]
            self.checksums[slot] = zlib.crc32(
                text.strip().encode(), self.checksums.get(slot, 0)
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in BREAK_TAGS:
            return self._end_block()
        self.in_link = self.in_link or (tag == "a" and "href" in attributes)
        if tag in _IGNORED_TAGS or (
            tag not in LAYOUT_TAGS and attributes.endswith("/")
        ):
            return
        name, is_boilerplate = _parse_attributes(attributes)
        if tag in _BLOCK_TAGS and tag not in _INLINE_BOILERPLATE_TAGS:
            while self.stack[-1].tag == "p" or self.stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._end_block()
        elif is_boilerplate or tag in _INLINE_BOILERPLATE_TAGS:
            self.paused[len(self.stack)], self.pending = self.pending, []
        else:
            return

        # Unnamed layout elements differ only by position, so keep them separate for alignment.
        is_positional = tag in LAYOUT_TAGS and not name
        self.unnamed[-1] += is_positional
        parent = self.stack[min(len(self.stack), _MAX_DEPTH) - 1]
        label = f"{tag} {name}"[:80] + "!" * is_boilerplate
        key = parent, label, is_positional and min(self.unnamed[-1], 16)
        if key not in self.slots:
            self.slots[key] = Slot(
                tag, label, is_boilerplate or tag in BOILERPLATE_TAGS
            )
            parent.children.append(self.slots[key])
        self.slots[key].instances += 1
        self.stack.append(self.slots[key])
        self.unnamed.append(0)
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        if self.open.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Slot:
        while len(self.stack) > 1:
            self._pop()
        self._end_block()
        for slot in [self.root, *self.slots.values()]:
            if slot.blocks:
                slot.block_count = len(slot.blocks)
                slot.variants = [self.checksums.get(slot, 0)]
                slot.constant = sorted({text_hash(text) for _, text in slot.blocks})
        return self.root

    def _pop(self) -> str:
        self._end_block()
        tag = self.stack.pop().tag
        self.unnamed.pop()
        self.open[tag] -= 1
        self.pending = self.paused.pop(len(self.stack), self.pending)
        return tag

    def _end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.place += 1
                self.stack[-1].blocks.append((self.place, text))
                self.stack[-1].chars += len(text)
            self.pending = []


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name (class, id or role) and whether it is hidden or boilerplate."""
    if not attributes:
        return "", False
    values = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    raw_names = (values[key] for key in ("class", "id", "role") if key in values)
    names = [_PAGE_SPECIFIC_PATTERN.sub("", name) for name in raw_names]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if not names:
        return "", is_hidden
    is_boilerplate = not BOILERPLATE_WORDS.isdisjoint(
        re.findall("[a-z0-9]+", " ".join(names))
    )
    return " ".join(names[0].split()), is_hidden or is_boilerplate
