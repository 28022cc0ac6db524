"""Parse possibly malformed HTML into a tree, handling implied tags and elements that a browser would hide."""

import re
from dataclasses import dataclass, field
from html import unescape

from meterhouse.llm.html_style import SCREEN_MEDIA, StyleSheets

# Deeper elements become siblings, as in browsers. No text is lost, and rendering stays within the recursion limit.
MAX_DEPTH = 120

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(["td", "th"])
ROW_GROUPS = frozenset(["tbody", "tfoot", "thead"])
PARAGRAPHS = HEADINGS | LISTS | set("blockquote dl figure hr p pre table xmp".split())
BLOCKS = PARAGRAPHS | set(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li
    main nav section summary""".split()
)
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}
# Safe to skip: these tags only provide structure, and all elements that belong in <head> are hidden anyway.
_STRUCTURAL_TAGS = frozenset(["body", "colgroup", "head", "html"])

# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset(["table", "template"])
_INLINE_SCOPE = _SCOPE | BLOCKS
_ENDS_PARAGRAPH = [({"p"}, _SCOPE)]
_IMPLIED_ENDS = {
    **dict.fromkeys(BLOCKS, _ENDS_PARAGRAPH),
    **dict.fromkeys(HEADINGS, [*_ENDS_PARAGRAPH, (HEADINGS, _INLINE_SCOPE)]),
    **dict.fromkeys(["dd", "dt"], [({"dd", "dt"}, _SCOPE | {"dl"}), *_ENDS_PARAGRAPH]),
    "li": [({"li"}, _SCOPE | LISTS), *_ENDS_PARAGRAPH],
    **dict.fromkeys(CELLS, [(CELLS | {"caption"}, _TABLE_SCOPE)]),
    "tr": [({"caption", "tr"}, _TABLE_SCOPE)],
    **dict.fromkeys(
        ROW_GROUPS | {"caption"},
        [({"caption", "tr"}, _TABLE_SCOPE), (ROW_GROUPS, _TABLE_SCOPE)],
    ),
    **dict.fromkeys(["optgroup", "option"], [({"option"}, _INLINE_SCOPE)]),
    **dict.fromkeys(["rp", "rt"], [({"rp", "rt"}, _INLINE_SCOPE)]),
    "a": [({"a"}, _INLINE_SCOPE)],
}

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+) >?
           | !--(?:-?> | .*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str]
    children: list["Element | str"] = field(default_factory=list)


class Page:
    """A parsed HTML page with its ``root`` element and style sheets."""

    def __init__(self, html: str):
        self.root = Element("body", {})
        self._sheets = StyleSheets()
        self._open = [self.root]
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag or tag in _STRUCTURAL_TAGS:
                continue
            if markup["end"]:
                self._end(tag)
                continue
            element = self._start(tag, markup["attributes"])
            if tag in _RAW_TEXT_ENDS:
                end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
                self._add_raw_text(element, html[pos : end_match.start()])
                pos = end_match.end()
        self._add_text(html[pos:])

    def style(self, element: Element) -> dict[str, str]:
        """Resolve an element's style from browser defaults, style sheets and inline style, in increasing precedence."""
        tag, attributes = element.tag, element.attributes
        if tag in _NON_RENDERED_TAGS:
            return {"display": "none"}
        defaults = (
            {"display": "none"}
            if "hidden" in attributes or tag == "dialog" and "open" not in attributes
            else {}
        )
        return defaults | self._sheets.style(tag, attributes)

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_unescape(text))

    def _add_raw_text(self, element: Element, text: str) -> None:
        element.children.append(_unescape(text) if element.tag == "textarea" else text)
        if (
            element.tag == "style"
            and element.attributes.get("media", "all") in SCREEN_MEDIA
        ):
            self._sheets.add(text)

    def _start(self, tag: str, attributes: str) -> Element:
        for tags_to_close, scope in _IMPLIED_ENDS.get(tag, ()):
            if depth := self._depth_of(tags_to_close, scope):
                del self._open[depth:]
        if tag in CELLS and self._depth_of({"tr"}, _TABLE_SCOPE) is None:
            self._start("tr", "")
        matches = reversed(_ATTRIBUTE.findall(attributes))
        element = Element(
            tag,
            {
                name.lower(): double or single or bare
                for name, double, single, bare in matches
            },
        )
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        if (
            tag not in _VOID_TAGS
            and tag not in _RAW_TEXT_ENDS
            and not self._closes_itself(tag, attributes)
        ):
            self._open.append(element)
        return element

    def _closes_itself(self, tag: str, attributes: str) -> bool:
        """Check whether a tag is self-closing. A trailing slash only counts in SVG and MathML content."""
        foreign_tags = {"math", "svg"}
        return attributes.endswith("/") and (
            tag in foreign_tags or self._depth_of(foreign_tags, BLOCKS) is not None
        )

    def _end(self, tag: str) -> None:
        scope = _TABLE_SCOPE if tag in TABLE_PARTS or tag == "table" else _SCOPE
        depth = self._depth_of(
            HEADINGS if tag in HEADINGS else {tag}, () if tag == "template" else scope
        )
        if depth is None:
            if tag in ("br", "p"):
                self._open[-1].children.append(Element(tag, {}))
        elif tag in _FORMATTING_TAGS:
            # Closing a misnested formatting tag, as in <b><p>one</b> line</p>, leaves its descendants open.
            del self._open[depth]
        else:
            del self._open[depth:]

    def _depth_of(self, tags, scope) -> int | None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope:
                break
        return None


def _unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric character references with thousands of digits exceed Python's integer string conversion limit.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
