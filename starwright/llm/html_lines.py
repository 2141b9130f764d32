"""Extract lines of visible text from an HTML page and classify them by their markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements, grouped by how their text content is handled.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure hr html main ol section summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Class names such as has-sidebar or tag-social describe an article and must not mark it as boilerplate.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_LINK_DENSITY = 0.8


class LineKind(IntEnum):
    """Markup-based classification of a line. ``FURNITURE`` means boilerplate."""

    FURNITURE = 0
    UNKNOWN = 1
    PROSE = 2


def visible_lines(html: str | None) -> tuple[list[str], list[LineKind]]:
    """Return the text and kind of each block in page order, with entities decoded and whitespace collapsed.

    Menus, ads, forms, comments and the like are boilerplate, as is everything outside the page's ``article``
    element (falling back to ``main``), if it has one. Paragraphs, headings and lists inside that element are prose.
    Malformed HTML is parsed on a best-effort basis.
    """
    parser = _TextBlockParser()
    # Browsers treat "<![" as the start of a comment, but older versions of HTMLParser raise on it.
    parser.feed((html or "").replace("<![", "<!-["))
    parser.finish()
    content_region = max(
        (context.region for _, context, _ in parser.blocks if not context.is_furniture),
        default=0,
    )

    def classify(context: _Context, is_link: bool) -> LineKind:
        if (
            context.is_furniture
            or context.region < content_region
            or (is_link and not context.region)
        ):
            return LineKind.FURNITURE
        return (
            LineKind.PROSE
            if context.region and context.is_prose and not is_link
            else LineKind.UNKNOWN
        )

    return [text for text, _, _ in parser.blocks], [
        classify(context, is_link) for _, context, is_link in parser.blocks
    ]


class _Context(NamedTuple):
    """Parser state inside an open element. ``region`` is 1 within ``main`` and 2 within ``article``."""

    tag: str = ""
    block: str = ""
    region: int = 0
    is_invisible: bool = False
    is_furniture: bool = False
    is_prose: bool = False
    is_link: bool = False

    def entering(self, tag: str, attributes: dict[str, str | None]) -> "_Context":
        # Ignore keywords on page-level elements (layout) and inside code blocks (syntax highlighting).
        tokens = (
            set()
            if tag in ("html", "body", "main") or self.block == "pre"
            else _tokenize_attributes(attributes)
        )
        boilerplate_hints = tokens & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
        region = (
            2
            if tag == "article"
            else 1 if tag == "main" or attributes.get("role") == "main" else 0
        )
        if self.region == 2:
            # A header inside an article contains its title, so it is not boilerplate.
            boilerplate_hints -= {"header"}
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        return _Context(
            tag,
            tag if tag in _BLOCK_TAGS else self.block,
            max(self.region, region),
            self.is_invisible
            or is_hidden
            or tag in _INVISIBLE_TAGS
            or (bool(boilerplate_hints) and tag not in _BLOCK_TAGS),
            bool(boilerplate_hints) or (self.is_furniture and region != 1),
            self.is_prose or tag in _PROSE_TAGS,
            (self.is_link and not region) or (tag == "a" and "href" in attributes),
        )


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    attr_text = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return (
        {
            word.lower()
            for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
        }
        if attr_text
        else set()
    )


class _TextBlockParser(HTMLParser):
    """HTML parser that collects ``blocks`` as (text, context, whether it is mostly link text) tuples."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, _Context, bool]] = []
        self._open = [_Context()]
        self._open_tags = Counter()
        self._parts = []
        self._link_length = 0
        self._after_break = False

    def finish(self) -> None:
        # Avoid emitting a truncated tag or comment at the end of the page as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
            self.handle_endtag(self._open[-1].block)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._open.append(self._open[-1].entering(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.is_invisible:
            self._parts.append(data)
            self._link_length += len(data.strip()) if context.is_link else 0
            self._after_break &= data.isspace()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                (
                    text,
                    self._open[-1],
                    self._link_length > _MAX_LINK_DENSITY * len(text),
                )
            )
        self._parts, self._link_length, self._after_break = [], 0, False
