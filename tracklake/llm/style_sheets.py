"""Apply a page's embedded CSS rules that affect text visibility and layout.

Supports tag, class, id and attribute selectors with descendant and child combinators. Rules that depend on
anything else, such as pseudo-classes, sibling combinators or screen size, are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from tracklake.llm.html_tree import Element

_LAYOUT_PROPERTY = re.compile(
    r"(?:display|visibility|white-space|text-align)\s*+:", re.IGNORECASE
)
_SCREEN_MEDIA_QUERIES = frozenset({"", "all", "screen", "only screen"})
# Matches a comment, a string, a delimiter or a run of other characters. Each may be cut off by the end of input.
_TOKEN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"]*+"?|'[^']*+'?|[{};/]|[^{};/"']++""", re.DOTALL
)
_ARGUMENTS = re.compile(r"\((?:[^()]++|\([^()]*+\))*+\)?")
_SELECTOR_PART = re.compile(
    r"""(?P<combinator>\s*+>\s*+|\s++) | (?P<name>[.\#]?[\w-]++|\*)
      | \[(?P<attribute>[\w-]++)(?:=["']?(?P<value>[^]"']*+)["']?)?] | .""",
    re.VERBOSE,
)


@dataclass(eq=False)
class _CompoundSelector:
    """The simple selectors (``marks``) one element must match, under a parent or ancestor matching ``previous``."""

    previous: _CompoundSelector | None = None
    is_child: bool = False
    marks: set[str] = field(default_factory=set)
    # Set on the last compound only: specificity (ids, classes, tags) plus rule index, and the rule's declarations.
    precedence: tuple[int, ...] = ()
    declarations: tuple[str, ...] = ()


def apply_style_sheets(body: Element) -> None:
    """Inline matching rules into each element's ``style`` in cascade order, so later declarations take precedence.

    The body itself is skipped, because pages that hide it do so only until their scripts have run.
    """
    selector_index = _build_selector_index(body)
    root = Element("html", body.attributes, [body])
    stack = [(root, set(), set())] if selector_index else []
    while stack:
        element, parent_matches, ancestor_matches = stack.pop()
        simple_selectors = _get_simple_selectors(element)
        matches = {
            compound
            for simple_selector in simple_selectors
            for compound in selector_index.get(simple_selector, ())
            if compound.marks <= simple_selectors
            if not compound.previous
            or compound.previous
            in (parent_matches if compound.is_child else ancestor_matches)
        }
        declarations = [
            declaration
            for compound in sorted(matches, key=lambda compound: compound.precedence)
            for declaration in compound.declarations
        ]
        if declarations and element not in (root, body):
            declarations += element.attributes.get("style", "").split(";")
            declarations.sort(
                key=lambda declaration: "!important" in declaration.lower()
            )
            element.attributes = element.attributes | {"style": ";".join(declarations)}
        path_matches = (
            ancestor_matches
            if matches <= ancestor_matches
            else ancestor_matches | matches
        )
        stack += [
            (child, matches, path_matches)
            for child in element.children
            if isinstance(child, Element)
        ]


def _get_simple_selectors(element: Element) -> set[str]:
    """Return all supported simple selectors that match the element."""
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    return selectors.union(
        *[(f"[{name}]", f"[{name}={value}]") for name, value in attributes.items()]
    )


def _build_selector_index(body: Element) -> dict[str, list[_CompoundSelector]]:
    """Index each compound selector by one of its simple selectors, to limit the candidates tested per element."""
    selector_index = defaultdict(list)
    rules = (rule for sheet in _iter_style_sheets(body) for rule in _parse_rules(sheet))
    for rule_index, (selectors, declarations) in enumerate(rules):
        for chain in filter(
            None, map(_parse_selector, _ARGUMENTS.sub("()", selectors).split(","))
        ):
            prefixes = [
                simple_selector[0]
                for compound in chain
                for simple_selector in compound.marks - {"*"}
            ]
            id_count, class_count = prefixes.count("#"), prefixes.count(
                "."
            ) + prefixes.count("[")
            chain[-1].precedence = (
                id_count,
                class_count,
                len(prefixes) - id_count - class_count,
                rule_index,
            )
            chain[-1].declarations = declarations
            for compound in chain:
                selector_index[min(compound.marks)].append(compound)
    return selector_index


def _iter_style_sheets(body: Element) -> Iterator[str]:
    """Yield the style sheets that apply to all screens and contain layout properties, in document order."""
    stack = [body]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            sheet = "".join(element.children)
            if _LAYOUT_PROPERTY.search(sheet) and _is_for_any_screen(
                element.attributes.get("media", "")
            ):
                yield sheet
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if isinstance(child, Element)
            ]


def _parse_rules(sheet: str) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield the selectors and layout declarations of each rule, skipping nested and conditional rules."""
    # Track the nesting depth of each open block, counting only rules and conditional blocks.
    depths = [0]
    selectors = ""
    declarations = []
    buffer = []
    for token in [*_TOKEN.findall(sheet), "}"]:
        if token not in ("{", "}", ";"):
            buffer.append(" " if token.startswith("/*") else token)
            continue
        text, buffer = "".join(buffer).strip(), []
        if token == "{":
            selectors = selectors if depths[-1] else text
            is_unconditional = text.lower().startswith("@media") and _is_for_any_screen(
                text[len("@media") :]
            )
            depths.append(depths[-1] + (not is_unconditional))
        elif depths[-1] == 1 and _LAYOUT_PROPERTY.match(text):
            declarations.append(text)
        if token == "}" and len(depths) > 1 and depths.pop() == 1 and declarations:
            yield selectors, tuple(declarations)
            declarations = []


def _parse_selector(selector: str) -> list[_CompoundSelector] | None:
    """Parse a selector into a chain of compound selectors, or return None if it is malformed or unsupported."""
    chain = [_CompoundSelector()]
    for part in _SELECTOR_PART.finditer(selector.strip()):
        if part["combinator"]:
            chain.append(_CompoundSelector(chain[-1], ">" in part["combinator"]))
        elif name := part["name"]:
            chain[-1].marks.add(name if name[0] in ".#" else name.lower())
        elif name := part["attribute"]:
            chain[-1].marks.add(
                f"[{name.lower()}]"
                if part["value"] is None
                else f"[{name.lower()}={part['value']}]"
            )
        else:
            return None
    return chain if all(compound.marks for compound in chain) else None


def _is_for_any_screen(media: str) -> bool:
    return not _SCREEN_MEDIA_QUERIES.isdisjoint(
        query.strip() for query in media.lower().split(",")
    )
