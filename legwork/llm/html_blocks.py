"""Split an HTML page into leaf blocks: the runs of text between block-level element boundaries."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXTLESS_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Block-level elements that define page layout rather than structure within a text.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)

# Page zones, with the tags and the class, id and role keywords that usually identify them.
ZONE_TAGS = {
    "content": "article main",
    "menu": "menu nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form search",
}
ZONE_KEYWORDS = {
    "content": "article articlebody content entry main post story",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip tags toolbar",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social trending widget",
    "form": "form login newsletter search signup subscribe",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts promo sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
}

_ZONE_BY_TAG = {tag: zone for zone, tags in ZONE_TAGS.items() for tag in tags.split()}
_ZONE_BY_KEYWORD = {
    word: zone for zone, keywords in ZONE_KEYWORDS.items() for word in keywords.split()
}
_ZONE_ORDER = list(ZONE_KEYWORDS)
# Modifier classes such as "has-sidebar" or "tag-ads" don't identify the element's own zone.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# The open elements that each start tag implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    ["p", *_HEADINGS], _HEADINGS
)


def _infer_zone(tag: str, attributes: dict) -> str | None:
    """Infer an element's zone. If several match, as in "comment-content", use the last one in ``_ZONE_ORDER``."""
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = (
        []
        if tag in ("html", "body")
        else _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attribute_text))
    )
    zones = {
        _ZONE_BY_TAG.get(tag),
        *(_ZONE_BY_KEYWORD.get(word.lower()) for word in words),
    } - {None}
    return max(zones, key=_ZONE_ORDER.index, default=None)


class Element:
    """An HTML element that stores the properties inherited from its ancestors to avoid tree traversals."""

    def __init__(self, tag: str, attributes: dict, parent: "Element | None"):
        self.tag, self.parent = tag, parent
        self.depth, self.block, self.container, self.zone = 0, self, self, None
        self.ancestry = frozenset()
        self.is_link = False
        self.is_textless = False
        if parent is None:
            return
        zone = _infer_zone(tag, attributes) if attributes else _ZONE_BY_TAG.get(tag)
        if tag == "article" and "in:article" in parent.ancestry:
            zone = "comments"
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        self.depth = parent.depth + 1
        self.zone = zone or parent.zone
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.container = self if tag in CONTAINER_TAGS else parent.container
        self.ancestry = (
            parent.ancestry | {f"in:{tag}"} if tag in BLOCK_TAGS else parent.ancestry
        )
        self.ancestry |= {f"within:{zone}"} if zone else set()
        self.is_link = parent.is_link or tag == "a" and "href" in attributes
        self.is_textless = (
            parent.is_textless
            or tag in TEXTLESS_TAGS
            or is_hidden
            and tag not in ("html", "body")
        )


@dataclass(frozen=True)
class Block:
    """A leaf text block. ``element`` is the outermost element that directly contains some of its text."""

    text: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._current = Element("", {}, None)
        self._open = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            non_blank = [
                (len(fragment), element)
                for fragment, element in fragments
                if fragment.strip()
            ]
            link_density = sum(
                size for size, element in non_blank if element.is_link
            ) / sum(size for size, _ in non_blank)
            self.blocks.append(
                Block(
                    text,
                    min((element for _, element in non_blank), key=lambda e: e.depth),
                    link_density,
                )
            )

    def _close(self, tag: str) -> None:
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS and not closed.is_textless:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if (
            tag in BLOCK_TAGS
            and self._current.is_textless == self._current.block.is_textless
        ):
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            if not self._current.is_textless:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._current = Element(tag, dict(attrs), self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_textless:
            self._pieces.append((data, self._current))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(i)


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with references decoded and whitespace collapsed. Accepts any markup."""
    parser = _BlockParser()
    # A character reference with thousands of digits is invalid and can exceed Python's integer conversion limit.
    parser.feed(re.sub(r"&#\d{4000,};?", "�", html))
    parser.close()
    parser.end_block()
    return parser.blocks
