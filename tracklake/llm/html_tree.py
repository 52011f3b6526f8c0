"""Parse real-world HTML into an element tree, inferring omitted tags.

Implements the parts of the HTML standard's tree construction algorithm that determine where text is placed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup", "col"}
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)

# Elements nested deeper than this become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 200

_SCOPE = CELL_TAGS | {"table", "caption", "template", "object", "button"}
_TABLE_SCOPE = frozenset({"table", "template"})
_ITEM_SCOPE = _SCOPE | LIST_TAGS | {"dl"}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dt": ({"dt", "dd"}, _ITEM_SCOPE),
    "dd": ({"dt", "dd"}, _ITEM_SCOPE),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "rt": ({"rt", "rp"}, {"ruby"}),
    "rp": ({"rt", "rp"}, {"ruby"}),
    "a": ({"a"}, _INLINE_SCOPE),
}

# Quantifiers are possessive and every branch accepts end of input, so malformed markup is matched in linear time.
_MARKUP = re.compile(
    r"""<(?: (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"? | '[^']*+'?)?)*+) (?:>|\Z)
           | !--(?:-?> | .*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE | re.ASCII)
    for tag in RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its child elements and text nodes. Tag and attribute names are lowercase."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page and return its body element. Accepts any string, however malformed."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(_decode_entities(html[position : match.start()]))
        position, (is_end_tag, name, attribute_text) = match.end(), match.groups()
        if not name:
            continue
        tag = name.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(
            tag, _parse_attributes(attribute_text), attribute_text.endswith("/")
        )
        if tag in RAW_TEXT_TAGS and builder.open[-1].tag == tag:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            text = html[position : end_match.start()]
            builder.open.pop().children.append(
                _decode_entities(text) if tag in ("title", "textarea") else text
            )
            position = end_match.end()
    builder.add_text(_decode_entities(html[position:]))
    return builder.open[0]


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body")]
        # Formatting elements implicitly closed by the end of a block, to be reopened for the text that follows.
        self._interrupted: list[Element] = []

    def add_text(self, text: str) -> None:
        if text and not (self.open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()):
            self._resume_formatting()
            self._insert(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "body"):
            self.open[0].attributes = attributes | self.open[0].attributes
        elif tag in TABLE_PART_TAGS:
            self._start_table_part(tag, attributes)
        elif tag != "head":
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if tag == "table":
                self._close({"table"}, _SCOPE)
            if tag in BLOCK_TAGS:
                self._close({"p"}, _SCOPE)
            else:
                self._resume_formatting()
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self.open.pop()
            self._push(tag, attributes)
            if tag in VOID_TAGS or self_closing and self._find({"svg", "math"}, ()):
                self.open.pop()

    def end(self, tag: str) -> None:
        if tag in FORMATTING_TAGS and any(
            element.tag == tag for element in self._interrupted
        ):
            self._interrupted = [
                element for element in self._interrupted if element.tag != tag
            ]
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
            self._interrupted = []
        elif tag in BLOCK_TAGS or tag in _SCOPE:
            scope = _ITEM_SCOPE if tag == "li" else () if tag == "template" else _SCOPE
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self._insert(Element("p"))
        elif tag == "br":
            self._insert(Element("br"))
        elif not self._close({tag}, _INLINE_SCOPE) and tag in FORMATTING_TAGS:
            self._end_around_blocks(tag)

    def _start_table_part(self, tag: str, attributes: dict[str, str]) -> None:
        """Unwind the stack to the table part's parent and open the part, adding any implied row group and row."""
        depth = self._find({"table"}, _TABLE_SCOPE)
        if not depth or tag in ("colgroup", "col"):
            return
        self._interrupted = []
        for implied, allowed in (("tbody", ROW_GROUP_TAGS), ("tr", {"tr"}))[
            : (tag == "tr") + 2 * (tag in CELL_TAGS)
        ]:
            if not any(
                element.tag in allowed for element in self.open[depth + 1 : depth + 2]
            ):
                del self.open[depth + 1 :]
                self._push(implied, {})
            depth += 1
        del self.open[depth + 1 :]
        self._push(tag, attributes)

    def _end_around_blocks(self, tag: str) -> None:
        """Close a misnested formatting element. Open blocks are reparented; their existing content stays formatted."""
        if depth := self._find({tag}, _SCOPE):
            formatting, *descendants = self.open[depth:]
            del self.open[depth:]
            if formatting.children[-1:] == descendants[:1]:
                self._insert(formatting.children.pop())
            self.open += descendants
            for element in descendants:
                n_closed = len(element.children) - (element is not self.open[-1])
                if formatting.attributes and n_closed > 0:
                    element.children[:n_closed] = [
                        Element(tag, formatting.attributes, element.children[:n_closed])
                    ]

    def _find(self, tags, scope) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0. The search stops at ``scope`` tags."""
        for depth in range(len(self.open) - 1, 0, -1):
            if (tag := self.open[depth].tag) in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(self, tags, scope) -> bool:
        if depth := self._find(tags, scope):
            unclosed = [
                element
                for element in self.open[depth + 1 :]
                if element.tag in FORMATTING_TAGS
            ]
            self._interrupted = list(
                {
                    element.tag: element for element in unclosed + self._interrupted
                }.values()
            )
            del self.open[depth:]
        return bool(depth)

    def _resume_formatting(self) -> None:
        while self._interrupted:
            element = self._interrupted.pop(0)
            self._push(element.tag, element.attributes)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        del self.open[MAX_DEPTH:]
        element = Element(tag, attributes)
        self._insert(element)
        self.open.append(element)

    def _insert(self, node: Element | str) -> None:
        """Append a node. Table content outside any cell is attached to the table and rendered before its rows."""
        parent = self.open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in TABLE_PART_TAGS
        ):
            parent = self.open[self._find({"table"}, ())]
        parent.children.append(node)


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated first, as Python would reject them."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
