"""Parse the visible text of an HTML page into blocks, each linked to its containing element."""

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple, Self

import pyarrow as pa

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose text is excluded from extraction.
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Maps an open element's tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 256

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``first`` to ``stop`` (exclusive).

    ``slot`` hashes the tag and class path from the root, so it is stable across a site's pages.
    """

    tag: str
    parent: "Element | None"
    slot: int
    first: int
    stop: int = 0
    furniture: bool = False
    unread: bool = False
    in_link: bool = False
    in_article: bool = False

    def holds(self, other: "Element") -> bool:
        """Return whether this element's block range contains that of ``other``."""
        return self.first <= other.first and other.stop <= self.stop


@dataclass(frozen=True)
class Block:
    """A paragraph, heading, list item or cell; ``linked`` counts its characters inside links."""

    text: str
    linked: int
    element: Element


@dataclass
class Outline:
    """A page's text blocks and their containing elements, both in document order."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


class FlatOutline(NamedTuple):
    """An outline stored as plain lists so it can be shuffled and restored without reparsing."""

    texts: list[str]
    slots: list[int]
    linked: list[int]
    holders: list[int]
    listed: list[int]
    elements: list[tuple]

    @classmethod
    def of(cls, page: Outline) -> Self:
        """Flatten ``page``, indexing its elements so that parents precede their children."""
        element_indices: dict[Element | None, int] = {None: 0}
        elements = []

        def get_or_assign_index(element: Element | None) -> int:
            if element not in element_indices:
                tag, parent, *rest = vars(element).values()
                elements.append((tag, get_or_assign_index(parent), *rest))
                element_indices[element] = len(elements)
            return element_indices[element]

        return cls(
            [block.text for block in page.blocks],
            [block.element.slot for block in page.blocks],
            [block.linked for block in page.blocks],
            [get_or_assign_index(block.element) for block in page.blocks],
            [get_or_assign_index(element) for element in page.elements],
            elements,
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Self:
        """Decompress and deserialize the output of ``pack``."""
        return cls(
            *pickle.loads(pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"))
        )

    def pack(self) -> bytes:
        """Serialize and compress the outline for transfer between tasks of the same job."""
        serialized = pickle.dumps(tuple(self))
        return len(serialized).to_bytes(8) + pa.compress(
            serialized, "zstd", asbytes=True
        )

    def outline(self) -> Outline:
        """Rebuild the ``Outline`` that was flattened by ``of``."""
        elements: list = [None]
        for tag, parent_index, *rest in self.elements:
            elements.append(Element(tag, elements[parent_index], *rest))
        blocks = map(
            Block, self.texts, self.linked, (elements[index] for index in self.holders)
        )
        return Outline(list(blocks), [elements[index] for index in self.listed])


def outline_of(html: str) -> Outline:
    """Parse any text as HTML. Open elements close with their parent; unmatched end tags are ignored."""
    parser = _OutlineParser()
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def _decode_entities(raw_text: str) -> str:
    # Python rejects integers with thousands of digits, and they are invalid code points anyway.
    return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))


class _OutlineParser:
    def __init__(self) -> None:
        self._outline = Outline()
        self._open = [Element("body", None, 0, 0)]
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def text(self, raw_text: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(
                chunk := _decode_entities(raw_text) if "&" in raw_text else raw_text
            )
            self._linked += len(chunk.strip()) if self._open[-1].in_link else 0
            self._after_break &= chunk.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                (container := self._holder()).tag, ()
            ):
                self._close(container)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not (
            tag in _SKIPPED_TAGS and attributes.endswith("/")
        ):
            if len(self._open) == _MAX_DEPTH:
                self._close(self._open[-1])
            self._open.append(self._element(tag, attributes))
            if tag in _BLOCK_TAGS:
                self._outline.elements.append(self._open[-1])

    def end(self, tag: str) -> None:
        for element in self._open[:0:-1]:
            if element.tag == tag:
                self._close(element)
                return
            if (
                element.tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and not element.unread
            ):
                return

    def finish(self) -> Outline:
        self._close(self._open[0])
        self._outline.elements = [e for e in self._outline.elements if e.stop > e.first]
        return self._outline

    def _element(self, tag: str, attributes: str) -> Element:
        parent = self._open[-1]
        is_skipped = tag in _SKIPPED_TAGS
        is_boilerplate = tag in _BOILERPLATE_TAGS
        path_segment = tag
        markers = {tag}
        if attributes:
            attrs = {
                name.lower(): "".join(rest)
                for name, *rest in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            keywords = _BOILERPLATE_WORDS.intersection(
                map(str.lower, _NAME_WORD.findall(names))
            )
            if keywords and tag not in ("html", "body", "main"):
                is_boilerplate, markers = True, keywords
            is_skipped |= "hidden" in attrs or bool(
                _INVISIBLE.search(attrs.get("style", ""))
            )
            path_segment += "".join(attrs.get("class", "").split()[:1])
        if parent.in_article and markers == {"header"}:
            is_boilerplate = False
        return Element(
            tag,
            parent,
            slot=(
                zlib.crc32(path_segment.encode(), parent.slot)
                if tag in _BLOCK_TAGS
                else parent.slot
            ),
            first=len(self._outline.blocks),
            furniture=is_boilerplate,
            unread=parent.unread or is_skipped,
            in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
            in_article=parent.in_article or tag in ("article", "main"),
        )

    def _holder(self) -> Element:
        element = self._open[-1]
        while element.tag not in _BLOCK_TAGS:
            element = element.parent
        return element

    def _close(self, element: Element) -> None:
        if element.tag in _BLOCK_TAGS:
            self._end_block()
        closed = None
        while closed is not element:
            closed = self._open.pop()
            closed.stop = len(self._outline.blocks)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._outline.blocks.append(Block(text, self._linked, self._holder()))
            self._pieces, self._linked, self._after_break = [], 0, False
