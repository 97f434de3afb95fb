"""Parse real-world HTML into an element tree, inferring omitted tags."""

import re
from collections import Counter
from html import unescape

# Void elements have no content. The content of raw text elements is never parsed as markup.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes script style textarea title xmp".split()
)
# Block-level elements. Each implicitly closes an open paragraph.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p pre search section
    summary table ul xmp""".split()
)
CELL_TAGS = frozenset(["td", "th"])
TABLE_SECTION_TAGS = frozenset(["thead", "tbody", "tfoot"])
TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | {"caption", "colgroup", "tr"}
TABLE_STRUCTURE_TAGS = TABLE_SECTION_TAGS | {"table", "tr"}
FOREIGN_TAGS = ("svg", "math")

# Scope boundaries: the search for an element to close stops at these tags.
TABLE_SCOPE = frozenset(["table", "template"])
SCOPE = TABLE_SCOPE | CELL_TAGS | {"button", "caption", "object"}
LIST_SCOPE = SCOPE | {"dir", "dl", "menu", "ol", "ul"}
# Maps a start tag to the open elements it implicitly closes and the scope to search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE | BLOCK_TAGS),
    "li": ({"li"}, LIST_SCOPE),
    "option": ({"option"}, SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, SCOPE | {"select"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, LIST_SCOPE)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, SCOPE | {"ruby"})),
    **dict.fromkeys(TABLE_PART_TAGS, (TABLE_PART_TAGS, TABLE_SCOPE)),
    "tr": (TABLE_PART_TAGS - TABLE_SECTION_TAGS, TABLE_SCOPE),
    **dict.fromkeys(CELL_TAGS, (TABLE_PART_TAGS - TABLE_STRUCTURE_TAGS, TABLE_SCOPE)),
}
# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 200

# Matches a tag, comment or declaration, even if unterminated at end of input, to avoid rescanning.
MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"? | '[^']*+'?)? )*+) >?
           | !--(?: -?> | .*? (?:--!?>|\Z))
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Element:
    """An HTML element with a tag, unparsed attributes and children (elements or decoded text)."""

    __slots__ = ("tag", "source", "children", "style")

    def __init__(self, tag: str, source: str = ""):
        self.tag, self.source = tag, source
        self.children: list[Element | str] = []
        self.style: dict[str, str] = {}

    def attributes(self) -> dict[str, str]:
        """Return attribute values by lowercase name, keeping the first value for a duplicate name."""
        matches = reversed(ATTRIBUTE_PATTERN.findall(self.source))
        return {
            name.lower(): _decode_entities("".join(value)) for name, *value in matches
        }


def parse(html: str) -> Element:
    """Parse a page or fragment and return its root element. Any string is accepted."""
    builder, position = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(html, position):
        builder.text(html[position : match.start()])
        closing_slash, tag, raw_attributes = match.groups()
        position = match.end()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif builder.start(tag, raw_attributes) and tag in RAW_TEXT_TAGS:
            end = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            builder.text(html[position:end], has_entities=tag in ("textarea", "title"))
            position = end
    builder.text(html[position:])
    return builder.stack[0]


class _TreeBuilder:
    """Builds a tree using a stack of open elements. A single root represents html, head and body."""

    def __init__(self):
        self.stack = [Element("body")]
        self.open: Counter[str] = Counter()
        # Inline elements whose end tag appeared inside a nested block. They close with that block.
        self.lingering: set[Element] = set()

    def text(self, text: str, has_entities: bool = True) -> None:
        if text and (
            self.stack[-1].tag not in TABLE_STRUCTURE_TAGS or not text.isspace()
        ):
            self._insert(_decode_entities(text) if has_entities else text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether the element remains open."""
        if tag in ("html", "head", "body"):
            return False
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE)
            if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
                self._pop()
        if tag in CELL_TAGS and self.stack[-1].tag != "tr":
            self.start("tr")
        elif tag in TABLE_PART_TAGS - CELL_TAGS:
            self._return_to_table(tag)

        if len(self.stack) > MAX_DEPTH:
            self._pop()
        element = Element(tag, raw_attributes)
        self._insert(element)
        is_foreign = tag in FOREIGN_TAGS or any(
            self.open[name] for name in FOREIGN_TAGS
        )
        if tag in VOID_TAGS or (is_foreign and raw_attributes.endswith("/")):
            return False
        self.stack.append(element)
        self.open[tag] += 1
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br")
        elif tag == "p":
            if not self._close({"p"}, SCOPE):
                self._insert(Element("p"))
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, SCOPE)
        elif tag in TABLE_PART_TAGS or tag in TABLE_SCOPE:
            self._close({tag}, TABLE_SCOPE if tag in TABLE_PART_TAGS else ())
        elif tag in BLOCK_TAGS or tag in SCOPE or tag in ("noscript", *FOREIGN_TAGS):
            self._close({tag}, LIST_SCOPE if tag == "li" else SCOPE - {"button"})
        elif self.open[tag] and not self._close({tag}, SCOPE | BLOCK_TAGS):
            self.lingering.add(next(e for e in reversed(self.stack) if e.tag == tag))

    def _return_to_table(self, part_tag: str) -> None:
        """Make the table or section that should contain ``part_tag`` the current element."""
        if not self.open["table"]:
            self.start("table")
        while self.stack[-1].tag not in TABLE_SECTION_TAGS | TABLE_SCOPE:
            self._pop()
        if part_tag == "tr" and self.stack[-1].tag == "table":
            self.start("tbody")

    def _insert(self, node: Element | str) -> None:
        """Append a node to the current element.

        Content misplaced between table cells is inserted before the table (foster parenting).
        """
        parent = self.stack[-1]
        if (
            parent.tag in TABLE_STRUCTURE_TAGS
            and getattr(node, "tag", "") not in TABLE_PART_TAGS
        ):
            for outer, inner in zip(self.stack[-2::-1], reversed(self.stack)):
                if inner.tag == "table":
                    outer.children.insert(len(outer.children) - 1, node)
                    return
        parent.children.append(node)

    def _close(self, tags: set[str], scope: frozenset[str]) -> bool:
        """Close the innermost open element matching ``tags``, along with its descendants.

        Return False if there is no match or a ``scope`` boundary is reached first.
        """
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[depth].tag
            if tag in tags:
                while len(self.stack) > depth or self.stack[-1] in self.lingering:
                    self._pop()
                return True
            if tag in scope:
                break
        return False

    def _pop(self) -> None:
        self.open[self.stack.pop().tag] -= 1


def _decode_entities(text: str) -> str:
    """Decode character references. Out-of-range numeric references become U+FFFD."""
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )
