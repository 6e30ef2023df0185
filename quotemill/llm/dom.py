"""Parse HTML into a tree of layout elements and their text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b

# HTML tags grouped by their role in text extraction.
_NON_RENDERED_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption hgroup legend li p pre summary tbody tfoot thead "
    "tr".split()
)
_WIDGET_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = _WIDGET_TAGS | {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
_LAYOUT_TAGS = _BOILERPLATE_TAGS | set(
    "article center details div dl fieldset figure main ol section table td th ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _LAYOUT_TAGS
# Elements that cannot contain a block, so they are implicitly closed when one starts.
_LINE_TAGS = _HEADING_TAGS | {"p"}
# Maps a start tag to the tags it implicitly closes and the ancestor tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords that mark an element as boilerplate. Only the ad keywords apply to inline elements,
# where a name like "comment" may be part of a code listing.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts promo sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup related share sidebar social sponsor subscribe".split()
)
# As in browsers, elements beyond a maximum depth are flattened into their parent.
_MAX_DEPTH = 200

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_START_OR_END_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A layout or named element. Plain paragraphs are treated as part of its text.

    ``key`` is a hash of the path of tags and names from the root, so it is stable across pages
    that share a template. ``children`` lists the direct child tags, which represent the element's
    presentation style.
    """

    key: bytes
    tag: str
    parent: "Element | None"
    is_furniture: bool = False
    is_main: bool = False
    is_hidden: bool = False
    has_title: bool = False
    children: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0


class Page:
    """A parsed page: its ``elements``, parents first, and ``blocks`` as (element, text) pairs."""

    def __init__(self, source: str):
        self.elements = [Element(b"", "body", None)]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [("body", self.elements[0])]
        self._pieces = []
        self._in_link = False
        self._namesakes = Counter()
        # A block interrupted by a widget, an ad or a hidden inline element resumes after it.
        self._interrupted = {}

        position = 0
        while match := _MARKUP.search(source, position):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _NON_RENDERED_TAGS:
                # Honor XHTML self-closing syntax unless a matching end tag follows.
                if (
                    not match[3].endswith("/")
                    or _START_OR_END_TAG_PATTERNS[tag].search(source, position)[1]
                ):
                    position = _END_TAG_PATTERNS[tag].search(source, position).start()
            elif tag:
                self._start(tag, match[3])
        self._add_text(source[position:])
        self._close_from(1)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._in_link:
            self._open[-1][1].n_link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._open[-1][1], text))
            self._open[-1][1].n_chars += len(text)
        self._pieces = []

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS and tag not in _WIDGET_TAGS:
            self._start_block(tag, _parse_attributes(raw_attributes))
        elif tag == "a" or not (
            tag in _VOID_TAGS or tag in ("html", "body") or raw_attributes.endswith("/")
        ):
            self._start_inline(tag, _parse_attributes(raw_attributes))

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._close(_LINE_TAGS, _BLOCK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self._end_block()
        self._enter(tag, attributes)

    def _start_inline(self, tag: str, attributes: dict[str, str]) -> None:
        # Track a same-name tag inside a skipped element, or its end tag would close the outer one.
        is_skipped = (
            tag in _WIDGET_TAGS or tag == self._open[-1][0] or _is_hidden(attributes)
        )
        if (
            "-" in tag
            and _extract_element_keywords(tag, attributes) & _BOILERPLATE_WORDS
            and not is_skipped
        ):
            self._start_block(tag, attributes)
        elif is_skipped or (
            attributes and _extract_element_keywords(tag, attributes) & _ADVERT_WORDS
        ):
            if len(self._open) < _MAX_DEPTH:
                self._interrupted[len(self._open)], self._pieces = self._pieces, []
                self._enter(tag, attributes | {"hidden": ""})
        elif tag == "a":
            self._in_link = "href" in attributes
            self._open[-1][1].n_links += self._in_link

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        if len(self._open) >= _MAX_DEPTH:
            return
        element = parent = self._open[-1][1]
        parent.children.append(tag)
        parent.has_title |= tag == "h1"
        is_plain = tag in _HEADING_TAGS or (tag in _PARAGRAPH_TAGS and not attributes)
        if not is_plain or _is_hidden(attributes):
            keywords = _extract_element_keywords(tag, attributes)
            name = " ".join([tag, *sorted(keywords)])
            self._namesakes[parent, name] += 1
            path_segment = f"{name} {self._namesakes[parent, name]}".encode()
            element = Element(
                blake2b(parent.key + path_segment, digest_size=8).digest(), tag, parent
            )

            hints = keywords & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
            in_main = any(ancestor.is_main for _, ancestor in self._open)
            element.is_furniture = bool(hints - {"header"} if in_main else hints)
            element.is_hidden = parent.is_hidden or _is_hidden(attributes)
            element.is_main = bool({tag, attributes.get("role")} & {"article", "main"})
            self.elements.append(element)
        self._open.append((tag, element))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _HEADING_TAGS:
            self._close(_HEADING_TAGS)
        elif tag in _BLOCK_TAGS or "-" in tag or self._interrupted:
            self._close({tag})

    def _close(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                self._close_from(depth)
                break
            if self._open[depth][0] in scope_tags:
                break

    def _close_from(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            self._end_block()
            self._open.pop()
            self._pieces = self._interrupted.pop(len(self._open), [])
        self._in_link = False


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }


def _extract_element_keywords(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract keywords from an element's class, id and role, and from a custom element's tag."""
    # Section and anchor ids are often generated from a heading, so they are unreliable signals.
    attribute_names = (
        ("class", "id", "role")
        if tag in _BLOCK_TAGS and tag != "section"
        else ("class", "role")
    )
    values = [
        tag if "-" in tag else "",
        *(attributes.get(name, "") for name in attribute_names),
    ]
    keywords = {word.lower() for word in _WORD.findall(" ".join(values))}
    return keywords | {attributes.get("id")} & _BOILERPLATE_WORDS


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(
        style and _NOT_DISPLAYED.search(style.lower())
    )
