"""Resolve the ``display`` and ``visibility`` of elements from the styles declared in a page.

The ``hidden`` attribute, embedded style sheets and inline styles follow the CSS cascade: importance,
then specificity, then source order. Only selectors made of a tag, classes and an id are fully
evaluated. A rule with other conditions, such as an ancestor, a state or a screen size, can show the
elements matching its rightmost compound selector but never hides them, so ambiguous text is kept.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from tallyhouse.llm.html_tree import Element

HIDING_HINT_PATTERN = re.compile("hidden|display|visibility", re.IGNORECASE)
HIDING_VALUES = frozenset(["none", "hidden", "collapse"])
# Style sheets inside these elements are ignored.
INERT_TAGS = frozenset(["noscript", "template"])
SCREEN_MEDIA = frozenset(["", "all", "screen"])

COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z]+)[^;!]*(!\s*important)?"
)
SELECTOR_ARGUMENT_PATTERN = re.compile(r"\([^()]*+\)|(?<=\[)[^\[\]]*+\]")
COMBINATOR_PATTERN = re.compile(r"[\s>+~]")
COMPOUND_SELECTOR_PATTERN = re.compile(r"\*?([\w-]*+)((?:[.#][\w-]++)*+)")
CLASS_OR_ID_PATTERN = re.compile(r"[.#][\w-]+")

# Declaration origins, from lowest to highest priority.
ATTRIBUTE, SHEET, INLINE = range(3)


class Declaration(NamedTuple):
    """A CSS declaration. Instances sort in cascade order, so the greatest takes precedence."""

    is_important: bool
    origin: int
    precedence: tuple[
        int, ...
    ]  # style sheets only: specificity (ids, classes, tags), then source order
    name: str
    value: str


# (required tag/class/id names, declaration) pairs, indexed by one of the required names.
Rules = dict[str, list[tuple[frozenset[str], Declaration]]]


def apply_styles(root: Element) -> None:
    """Set the ``style`` of every element under ``root``."""
    elements = list(_iter_elements(root))
    rules = _parse_rules([element for element in elements if element.tag == "style"])
    for element in elements:
        if rules or HIDING_HINT_PATTERN.search(element.source):
            element.style = {
                d.name: d.value
                for d in sorted(_iter_matching_declarations(element, rules))
            }


def _iter_elements(parent: Element) -> Iterator[Element]:
    stack = parent.children[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, Element) and node.tag not in INERT_TAGS:
            yield node
            stack += node.children[::-1]


def _iter_matching_declarations(
    element: Element, rules: Rules
) -> Iterator[Declaration]:
    attributes = element.attributes()
    if "hidden" in attributes:
        yield Declaration(False, ATTRIBUTE, (), "display", "none")
    classes = (f".{name}" for name in attributes.get("class", "").split())
    names = {"*", element.tag, f"#{attributes.get('id', '')}", *classes}
    for name in names & rules.keys():
        yield from (
            declaration
            for required_names, declaration in rules[name]
            if required_names <= names
        )
    yield from _parse_declarations(attributes.get("style", ""), INLINE)


def _parse_declarations(block: str, origin: int) -> list[Declaration]:
    """Return the highest-priority declaration for each property in a block."""
    matches = sorted(
        DECLARATION_PATTERN.findall(block.lower()), key=lambda match: bool(match[2])
    )
    by_name = {
        name: Declaration(bool(important), origin, (), name, value)
        for name, value, important in matches
    }
    return list(by_name.values())


def _parse_rules(sheets: list[Element]) -> Rules:
    """Build a rule index with the highest-priority declaration for each selector and property."""
    effective: dict[tuple[frozenset[str], str], Declaration] = {}
    blocks = (block for sheet in sheets for block in _iter_rule_blocks(sheet))
    for position, (selectors, block, is_unconditional) in enumerate(blocks):
        for parsed in _parse_declarations(block, SHEET):
            for names, specificity, is_simple in _parse_selectors(selectors):
                if (
                    is_simple and is_unconditional
                ) or parsed.value not in HIDING_VALUES:
                    ranked = parsed._replace(precedence=(*specificity, position))
                    key = names, parsed.name
                    effective[key] = max(effective.get(key, ranked), ranked)
    rules: Rules = defaultdict(list)
    for (names, _), declaration in effective.items():
        rules[min(names)].append((names, declaration))
    return rules


def _iter_rule_blocks(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declarations, and whether it applies to every screen."""
    is_screen_media = (
        sheet.attributes().get("media", "").strip().lower() in SCREEN_MEDIA
    )
    parts = re.split("([{}])", COMMENT_PATTERN.sub("", "".join(sheet.children)))
    preludes = []
    for text, brace in zip(parts[::2], [*parts[1::2], "}"]):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            yield preludes.pop(), text, is_screen_media and not preludes


def _parse_selectors(
    selector_list: str,
) -> Iterator[tuple[frozenset[str], tuple[int, int, int], bool]]:
    """Yield ``(names, specificity, is_simple)`` for each selector.

    ``names`` holds the tag, classes and id of the rightmost compound selector. ``is_simple`` is
    true if the selector has no other conditions.
    """
    for selector in filter(
        None,
        map(str.strip, SELECTOR_ARGUMENT_PATTERN.sub("", selector_list).split(",")),
    ):
        compounds = [
            COMPOUND_SELECTOR_PATTERN.match(part)
            for part in COMBINATOR_PATTERN.split(selector)
        ]
        tag, qualifiers = compounds[-1].groups()
        names = {tag.lower(), *CLASS_OR_ID_PATTERN.findall(qualifiers)} - {""}
        tag_count = sum(bool(compound[1]) for compound in compounds)
        specificity = selector.count("#"), sum(map(selector.count, ".:[")), tag_count
        yield frozenset(names or "*"), specificity, compounds[-1][0] == selector
