"""Parse a web page into a sequence of visible text blocks, each annotated with its ancestor elements."""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), inline, and invisible (content is not rendered as text).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}, "body": {"head"}}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """A leaf block: its ``text``, its ancestor ``path`` as a bitmask, and its nesting relative to the previous block.

    ``in_bulk`` is true if the block is inside the element whose children contain the most non-link text.
    """

    text: str
    path: int
    link_share: float
    levels_closed: int
    levels_opened: int
    in_bulk: bool = False


def split_blocks(html: str, path_bits: Mapping[str, int]) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed.

    ``path_bits`` maps each tag, such as ``nav``, and each word of a class, id or role, such as ``.nav``, to its bit.
    Malformed markup is tolerated: missing end tags are inferred and unmatched ones are ignored.
    """
    parser = _BlockParser(path_bits)
    # Browsers treat a marked section as a comment, whereas some versions of HTMLParser reject unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    for block in parser.blocks[_find_main_content_slice(parser.blocks)]:
        block.in_bulk = True
    return parser.blocks


def _find_main_content_slice(blocks: list[Block]) -> slice:
    """Return the slice of blocks inside the element whose children contain the most non-link text.

    Nesting is rebuilt with a stack that holds each open element's running non-link text length and first block index.
    """
    stack, closed_elements = [[0.0, 0]], []
    for index, block in enumerate(blocks):
        closed_elements += [(*stack.pop(), index) for _ in range(block.levels_closed)]
        stack += [[0.0, index] for _ in range(block.levels_opened)]
        stack[-2:][0][0] += len(block.text) * (1 - block.link_share)
    _, start, end = max(
        closed_elements + [(*element, len(blocks)) for element in stack]
    )
    return slice(start, end)


class _Element(NamedTuple):
    tag: str
    path: int
    level: int
    block_tag: str
    invisible: bool


class _BlockParser(HTMLParser):
    def __init__(self, path_bits: Mapping[str, int]):
        super().__init__()
        self.blocks: list[Block] = []
        self._bits = path_bits
        self._stack = [_Element("", 0, 0, "", False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._path, self._linked = -1, 0
        self._last_level = self._lowest_level = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            return self.handle_data(" ")
        is_block = (
            tag not in INLINE_TAGS
            and tag not in INVISIBLE_TAGS
            and not self._stack[-1].invisible
        )
        if is_block:
            self.end_block()
            while (
                enclosing_tag := self._stack[-1].block_tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(enclosing_tag)
        if tag in VOID_TAGS:
            return
        parent = self._stack[-1]
        path = parent.path | self._bits.get(tag, 0)
        invisible = parent.invisible or tag in INVISIBLE_TAGS
        for name, value in attrs:
            invisible |= name == "hidden"
            if (
                value
                and name in ("class", "id", "role")
                and tag not in ("html", "body")
            ):
                for word in _NAME_PART.findall(value):
                    path |= self._bits.get(f".{word.lower()}", 0)
        block_tag = tag if is_block else parent.block_tag
        self._stack.append(
            _Element(tag, path, parent.level + is_block, block_tag, invisible)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._stack[-1].invisible:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._path &= self._stack[-1].path
            self._linked += len(data) if self._open["a"] else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            level = self._stack[-1].level
            lowest_level = self._lowest_level
            link_density = min(self._linked / len(text), 1)
            self.blocks.append(
                Block(
                    text,
                    self._path,
                    link_density,
                    self._last_level - lowest_level,
                    level - lowest_level,
                )
            )
            self._last_level = self._lowest_level = level
        self._pieces, self._path, self._linked = [], -1, 0

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its open descendants. An inline end tag never closes a block element."""
        while True:
            if self._stack[-1].level > self._stack[-2].level:
                if tag in INLINE_TAGS:
                    return
                self.end_block()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._lowest_level = min(self._lowest_level, self._stack[-1].level)
            if element.tag == tag:
                return
