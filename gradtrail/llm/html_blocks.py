"""Split an HTML page into leaf blocks: the runs of visible text between block-level tags, each with its tag path."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

# In a labelled page, this attribute is "1" on main text and "0" elsewhere. The innermost label takes precedence.
LABEL_ATTRIBUTE = "data-main-text"

# Element categories from the HTML standard: inline, void (no end tag), and those that render no page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)

# The open elements that each start tag implicitly closes. Any other block-level tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

# The headings that may be the title of an article.
TITLE_TAGS = ("h1", "h2")

# _MARKUP matches a comment, raw text element, tag or declaration. Any of them may run to the end of the page.
# A self-closing slash is ignored on a raw text element that has a matching end tag.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}
              (?: (?<!/)> | >(?=(?:[^<]++|<(?!/?\1[\s/>]))*+</) )
              (?:[^<]++|<(?!/\1[\s/>]))*+
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(f"id|class|role|style|{LABEL_ATTRIBUTE}|hidden")
_SELF_CLOSING_SUFFIXES = frozenset(["/", " /", '"/', "'/", "\n/", "\t/"])
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A text block and its path: the distinct tags and id/class/role tokens of its enclosing elements.

    The path is delta-encoded as the previous block's path minus ``left`` plus ``entered``, so storage is linear in
    page size at any nesting depth. ``tokens`` are features for the innermost tags, the depth change from the previous
    block, word count and link density. They also give the block's position relative to the most recent titles'
    sections and to the *lead*, the section with the most non-link text.
    """

    text: str
    left: tuple[str, ...]
    entered: tuple[str, ...]
    tokens: tuple[str, ...]
    is_main: bool


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    outer_tag: str = ""
    depth: int = 0
    path_size: int = 0
    is_seen: bool = True
    is_main: bool = False


@dataclass
class _Section:
    """A title's section: blocks ``start`` to ``stop``, in the lowest common ancestor of the title and the next block.

    ``depth`` is the depth of that ancestor. ``prose`` counts the section's non-link characters.
    """

    start: int
    stop: int
    depth: int | None = None
    prose: int = 0

    def offer(
        self, block_idx: int, min_depth: int, depth: int, prose_chars: int
    ) -> str:
        """Add the next block if it belongs to this section, and return its position relative to the section.

        ``min_depth`` is the shallowest depth reached since the previous block.
        """
        self.depth = min_depth if self.depth is None else self.depth
        if block_idx > self.stop or min_depth < self.depth:
            return "after"
        self.stop, self.prose = block_idx + 1, self.prose + prose_chars
        return f"within:{min(depth - self.depth, 4)}"

    def side_of(self, block_idx: int) -> str:
        return (
            "before"
            if block_idx < self.start
            else "within" if block_idx < self.stop else "after"
        )


def leaf_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(html.removeprefix("\N{BYTE ORDER MARK}"))
    # Skip titles whose section spans the whole page, such as the site name, since they do not distinguish any content.
    lead = max(
        (section for section in parser.sections if section.depth),
        key=attrgetter("prose"),
        default=None,
    )
    if lead is None:
        return parser.blocks
    return [
        Block(
            text, left, entered, (*tokens, f"lead:{lead.side_of(block_idx)}"), is_main
        )
        for block_idx, (text, left, entered, tokens, is_main) in enumerate(
            parser.blocks
        )
    ]


class _Path:
    """The distinct tags and id/class/role tokens of the open elements, outermost first."""

    def __init__(self):
        self._tokens: dict[str, None] = {}
        self._reported = 0
        self._left: list[str] = []

    def extend(self, tokens: Iterable[str]) -> int:
        self._tokens.update(dict.fromkeys(tokens))
        return len(self._tokens)

    def shorten(self, size: int) -> None:
        while len(self._tokens) > size:
            token, _ = self._tokens.popitem()
            if len(self._tokens) < self._reported:
                self._reported -= 1
                self._left.append(token)

    def changes(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """Return the tokens removed and the tokens added since the last call."""
        added = tuple(
            islice(reversed(self._tokens), len(self._tokens) - self._reported)
        )[::-1]
        removed, self._left, self._reported = tuple(self._left), [], len(self._tokens)
        return removed, added


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.sections: list[_Section] = []
        self._open = [_Element()]
        self._open_tags = defaultdict(int)
        self._path = _Path()
        self._pieces: list[str] = []
        self._last_sections: dict[str, _Section] = {}
        self._link_chars = self._last_depth = self._least_depth = 0

    def read(self, html: str) -> None:
        parts = _MARKUP.split(html)
        self._add_text(unescape(parts[0]))
        for is_end, tag, attributes, text in zip(
            *(parts[offset::5] for offset in (2, 3, 4, 5)), strict=True
        ):
            if tag and not is_end:
                self._start(tag.lower(), attributes)
            if tag and (is_end or attributes[-2:] in _SELF_CLOSING_SUFFIXES):
                self._end(tag.lower())
            if text:
                self._add_text(unescape(text))
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            while self._open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._open[-1].block_tag)
            if self._open[-1].is_seen:
                self._end_block()
        # Ids, classes and roles on the body describe the whole page, so they are left out of the path.
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(
                _child(
                    self._open[-1],
                    tag,
                    _parse_attributes(attributes) if attributes else {},
                    self._path,
                )
            )
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in NON_CONTENT_TAGS
            and tag not in VOID_TAGS
            and self._open[-1].is_seen
        ):
            self._end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                self._least_depth = min(self._least_depth, self._open[-1].depth)
                self._path.shorten(self._open[-1].path_size)
                break

    def _add_text(self, data: str) -> None:
        if self._open[-1].is_seen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            text = " ".join(words)
            element = self._open[-1]
            block_idx = len(self.blocks)
            block_info = (
                block_idx,
                self._least_depth,
                element.depth,
                len(text) - min(self._link_chars, len(text)),
            )
            features = (
                f"in:{element.block_tag}",
                f"in:{element.outer_tag}>{element.block_tag}",
                f"words:{min(len(words).bit_length(), 7)}",
                f"links:{min(-(-4 * self._link_chars // len(text)), 4)}",
                f"up:{min(self._last_depth - self._least_depth, 4)}",
                f"down:{min(element.depth - self._least_depth, 4)}",
                *(
                    f"{title_tag}:{section.offer(*block_info)}"
                    for title_tag, section in self._last_sections.items()
                ),
            )
            self.blocks.append(
                Block(text, *self._path.changes(), features, element.is_main)
            )
            if element.block_tag in TITLE_TAGS:
                self.sections.append(_Section(block_idx, block_idx + 1))
                self._last_sections[element.block_tag] = self.sections[-1]
            self._last_depth = self._least_depth = element.depth
        self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by name. Return an empty dict if none of them can be relevant."""
    matches = (
        _ATTRIBUTE.findall(attributes)
        if _RELEVANT_ATTRIBUTE.search(attributes.lower())
        else ()
    )
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def _child(
    parent: _Element, tag: str, attributes: dict[str, str], path: _Path
) -> _Element:
    """Create the element for a start tag. Unless it is inline, add its tag and id/class/role tokens to ``path``."""
    is_visible = parent.is_seen and tag not in NON_CONTENT_TAGS
    is_main = parent.is_main
    tokens = ()
    if attributes:
        is_visible &= "hidden" not in attributes and not _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        is_main = attributes.get(LABEL_ATTRIBUTE, "1" if is_main else "0") == "1"
    if tag in INLINE_TAGS:
        return _Element(
            tag,
            parent.block_tag,
            parent.outer_tag,
            parent.depth,
            parent.path_size,
            is_visible,
            is_main,
        )
    if attributes:
        attribute_text = " ".join(
            filter(None, map(attributes.get, ("id", "class", "role")))
        )
        tokens = (f".{name.lower()}" for name in _NAME_TOKEN.findall(attribute_text))
    return _Element(
        tag,
        tag,
        parent.block_tag,
        parent.depth + 1,
        path.extend((tag, *tokens)),
        is_visible,
        is_main,
    )
