"""Parse HTML, including malformed markup, into blocks of visible text."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML and ARIA element names and attribute values, grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd hr caption".split()
)
_CONTAINER_TAGS = frozenset(
    """html body main article section div center table tr td th figure figcaption address details
    summary fieldset nav header footer aside form menu dialog""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select template svg".split()
)
# Keywords in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related share sharing sidebar social
    sponsor sponsored subscribe""".split()
)
_STATE_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_SECTION_RANKS = {"main": 1, "article": 2}
# Elements, besides <p>, that a start tag implicitly closes if they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z/!?]))
    |<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?
    |<[^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*+"|'[^']*+'|\S*))?""")


class Block(NamedTuple):
    """A text block and its position in the document structure.

    ``path`` holds the innermost block tag names and ``container`` is the enclosing container's id.
    ``section`` is 2 inside an article element, otherwise 1 inside the main element, otherwise 0.
    ``furniture`` is the id of the innermost enclosing boilerplate element (menu, footer, ad,
    comment, etc.), or 0 if there is none.
    """

    text: str
    path: str
    container: int
    section: int
    furniture: int
    link_share: float


class _Element(NamedTuple):
    name: str = ""
    block_depth: int = 0
    path: str = ""
    container: int = 0
    section: int = 0
    furniture: int = 0
    in_heading_group: bool = False
    in_link: bool = False


def text_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for text, _, end_slash, name, attributes in _TOKEN_PATTERN.findall(html):
        if text:
            parser.read_text(text)
        elif name:
            parser.read_tag(name.lower(), attributes, bool(end_slash))
    parser.end_block()
    return _unflag_page_wrapper(parser.blocks, parser.wrappers)


def _unflag_page_wrapper(blocks: list[Block], wrapper_ids: set[int]) -> list[Block]:
    """Clear the boilerplate flag on the page wrapper if every block is flagged.

    The page wrapper contains other boilerplate elements and most of the text, such as a form
    around the whole page or a layout container named after its sidebar.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.furniture] += len(block.text)
    half_total = char_counts.total() / 2
    page_wrappers = {
        wrapper
        for wrapper in wrapper_ids
        if not char_counts[0] and char_counts[wrapper] > half_total
    }
    return [
        block._replace(furniture=0) if block.furniture in page_wrappers else block
        for block in blocks
    ]


class _BlockParser:
    """Stack-based block parser. An end tag also closes any unclosed descendants of its element."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.wrappers: set[int] = set()
        self._open, self._counts = [_Element()], Counter()
        self._pieces = []
        self._link_chars = 0
        self._started = 0

    def read_text(self, text: str) -> None:
        element = self._open[-1]
        if element.furniture == self._open[element.block_depth].furniture:
            self._pieces.append(unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)))
            self._link_chars += len(text) if element.in_link else 0

    def read_tag(self, name: str, attributes: str, is_end: bool) -> None:
        is_block = name in _PARAGRAPH_TAGS or name in _CONTAINER_TAGS
        if is_block:
            self.end_block()
        if name in _VOID_TAGS:
            self._pieces.append(" " if name == "br" else "")
        elif is_end:
            self._close(name)
        elif is_block:
            innermost = self._open[self._open[-1].block_depth].name
            if innermost == "p" or innermost in _IMPLIED_END_TAGS.get(name, ()):
                self._close(innermost)
            self._start(name, attributes, len(self._open))
        elif name == "a" or not attributes.endswith("/"):
            self._start(name, attributes, self._open[-1].block_depth)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[self._open[-1].block_depth]
            boilerplate_id = element.furniture or (
                element.in_heading_group and element.name != "h1"
            )
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(
                Block(
                    text,
                    element.path,
                    element.container,
                    element.section,
                    boilerplate_id,
                    link_density,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, name: str, attributes: str, block_depth: int) -> None:
        parent = self._open[-1]
        hints = {name} & _BOILERPLATE_TAGS | (
            _find_boilerplate_hints(attributes) if attributes else set()
        )
        # An article's header holds its title, so it is not boilerplate. Nor is the page as a whole.
        is_article_header = hints == {"header"} and parent.section > 0
        self._started += 1
        boilerplate_id = parent.furniture
        if name in ("html", "body", "main"):
            boilerplate_id = 0
        elif hints and not is_article_header:
            self.wrappers.add(boilerplate_id)
            boilerplate_id = self._started
        self._counts[name] += 1
        self._open.append(
            _Element(
                name,
                block_depth,
                f"{self._open[parent.block_depth].name}/{name}",
                self._started if name in _CONTAINER_TAGS else parent.container,
                max(parent.section, _SECTION_RANKS.get(name, 0)),
                boilerplate_id,
                parent.in_heading_group or is_article_header,
                parent.in_link or name == "a",
            )
        )

    def _close(self, name: str) -> None:
        closed_tag = None
        while self._counts[name] and closed_tag != name:
            closed_tag = self._open.pop().name
            self._counts[closed_tag] -= 1


def _find_boilerplate_hints(attributes: str) -> set[str]:
    """Return the boilerplate indicators found in an element's attributes."""
    hints = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            tokens = (
                token
                for token in value.strip("\"'").split()
                if not token.startswith(_STATE_PREFIXES)
            )
            hints |= _BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z0-9]+", " ".join(tokens))
            )
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            hints.add("hidden")
    return hints
