"""Parse HTML, including malformed markup, into a tree of the content a browser would display.

Optional end tags are inferred, unmatched end tags are ignored, and content that is not displayed
is excluded from the tree. Parsing time is linear in the length of the page.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element categories from the parsing and rendering chapters of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
PREFORMATTED_TAGS = frozenset("listing plaintext pre xmp".split())
BLOCK_TAGS = frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p search section summary table""".split()
).union(HEADING_TAGS, LIST_TAGS, PREFORMATTED_TAGS)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    """annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp
    script style template title video""".split()
)
_SCOPE_TAGS = frozenset("button caption object table td template th".split())

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS),
    "dd": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "optgroup": ({"option"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "table": ({"table"}, _SCOPE_TAGS),
}

# Deeper elements are flattened: they keep their text and line breaks but lose their own layout.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: =\s*+"[^"]*+"? | =\s*+'[^']*+'? | [^>=]++ | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_INLINE_STYLE_SPECIFICITY = 1000
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_CSS_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")


@dataclass(slots=True)
class Element:
    """A displayed element whose children are elements and strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    visible: bool = True
    style: dict[str, str] = field(default_factory=dict)


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that sorts last takes precedence."""

    important: bool
    specificity: int
    place: int
    name: str
    value: str


def parse_visible_tree(html: str) -> tuple[str | None, Element]:
    """Return the page's title (None if missing) and the root of its displayed content."""
    tokens = list(_tokenize(html))
    stylesheets = (
        text for kind, tag, text in tokens if kind == "text" and tag == "style"
    )
    builder = _TreeBuilder(_parse_style_rules(" ".join(stylesheets)))
    for kind, tag, text in tokens:
        if kind == "text":
            builder.add_text(text)
        elif kind == "end":
            builder.end(tag)
        elif tag not in ("html", "head", "body"):
            builder.start(tag, text)
    return builder.title, builder.root


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield a `(kind, tag, text)` token for each start tag, end tag and text run.

    For tags, `text` holds the unparsed attributes. For text runs, `tag` is the enclosing
    raw-text tag, if any.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", "", _unescape_text(html[position : match.start()])
        position = match.end()
        slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        yield "end" if slash else "start", tag, attributes
        if tag in _RAW_TEXT_TAGS and not slash:
            raw_text = html[
                position : _RAW_TEXT_ENDS[tag].search(html, position).start()
            ]
            position += len(raw_text)
            yield "text", tag, (
                _unescape_text(raw_text) if tag in ("textarea", "title") else raw_text
            )
    yield "text", "", _unescape_text(html[position:])


def _unescape_text(text: str) -> str:
    """Decode HTML character references and remove NUL characters."""
    if "&#" in text:
        # Truncate long numbers to stay within Python's int conversion limit. They are not valid
        # code points anyway.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text).replace("\0", "")


def _parse_style_rules(stylesheet: str) -> dict[str, list[_Declaration]]:
    """Return the effective declarations for each selector, ignoring conditional rules."""
    rules, depth, selectors = {}, 0, ""
    for match in _CSS_BRACE.finditer(_CSS_COMMENT.sub("", stylesheet)):
        text, brace = match.groups()
        if brace == "{":
            depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
        elif depth:
            depth, declarations = depth - 1, _parse_declarations(text, match.start())
            for selector in (
                map(str.strip, selectors.split(","))
                if declarations and selectors
                else ()
            ):
                ranked = [
                    decl._replace(specificity=_specificity(selector))
                    for decl in declarations
                ]
                rules[selector] = _resolve_cascade(rules.get(selector, []) + ranked)
    return rules


def _specificity(selector: str) -> int:
    return 100 * ("#" in selector) + 10 * ("." in selector) + selector[:1].isalpha()


def _parse_declarations(style: str, offset: int = 0) -> list[_Declaration]:
    """Return the effective declarations in a CSS block, with inline-style specificity."""
    return _resolve_cascade(
        _Declaration(
            bool(match[3]),
            _INLINE_STYLE_SPECIFICITY,
            offset + match.start(),
            *match.group(1, 2),
        )
        for match in _DECLARATION.finditer(style.lower())
    )


def _resolve_cascade(declarations: Iterable[_Declaration]) -> list[_Declaration]:
    return list({decl.name: decl for decl in sorted(declarations)}.values())


class _TreeBuilder:
    """Builds the tree using a stack of open elements and an index of their depths by tag."""

    def __init__(self, rules: dict[str, list[_Declaration]]) -> None:
        self.root, self.title = Element("body"), None
        self._rules = rules
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def add_text(self, text: str) -> None:
        """Add text to the innermost open element, unless its content is hidden."""
        parent = self._open[-1]
        if parent.tag == "title" and self.title is None and not self._depths["svg"]:
            self.title = " ".join(text.split())
        if parent.visible and not _is_collapsed(parent):
            parent.children.append(text)

    def start(self, tag: str, attribute_text: str) -> None:
        """Open an element after applying any implied end and start tags."""
        if tag in _TABLE_PART_TAGS:
            if not self._make_room_in_table(tag):
                return
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._close_from(len(self._open) - 1)

        matches = reversed(_ATTRIBUTE.findall(attribute_text))
        self._push(
            Element(tag, {name.lower(): "".join(value) for name, *value in matches})
        )
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and self._innermost(["math", "svg"])
        ):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        """Close an element and its descendants if it is open and in scope."""
        if tag == "br":
            self.start(tag, "")
        elif tag == "p":
            if not self._close([tag], _SCOPE_TAGS):
                self._open[-1].children.append(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close([tag], ["table", "template"])
        elif tag == "template":
            self._close([tag], [])
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS or tag in _NON_RENDERED_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS)
        elif self._innermost([tag]) > self._block_depths[-1]:
            self._close_from(self._depths[tag][-1])

    def _make_room_in_table(self, tag: str) -> bool:
        """Unwind the stack to a valid parent for a table part. Return False outside a table."""
        if self._innermost(["table"]) <= self._innermost(["template"]):
            return False
        parent_tags = (
            ["table", *ROW_GROUP_TAGS] if tag == "tr" or tag in CELL_TAGS else ["table"]
        )
        self._close_from(self._innermost(parent_tags + ["tr"] * (tag in CELL_TAGS)) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr"))
        return True

    def _push(self, element: Element) -> None:
        parent, depth = self._open[-1], len(self._open)
        element.style = self._style(element)
        visibility = element.style.get("visibility")
        element.visible = visibility == "visible" or (
            parent.visible and visibility not in ("collapse", "hidden")
        )
        if _is_displayed(element) and (
            element.tag == "summary" or not _is_collapsed(parent)
        ):
            if depth <= _MAX_DEPTH or element.tag in _VOID_TAGS:
                parent.children.append(element)
            else:
                element.children = parent.children
                self._mark_flattened_edge(element)
        self._open.append(element)
        self._depths[element.tag].append(depth)
        if element.tag in BLOCK_TAGS or element.tag in _SCOPE_TAGS:
            self._block_depths.append(depth)

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve an element's style from its inline style and its tag, class and id rules."""
        tag, attributes = element.tag, element.attributes
        declarations = (
            _parse_declarations(attributes["style"]) if "style" in attributes else []
        )
        if self._rules:
            names = [f".{name}" for name in attributes.get("class", "").split()]
            names.append(f"#{attributes.get('id', '')}")
            for selector in [
                tag,
                *(prefix + name for name in names for prefix in ("", tag)),
            ]:
                declarations += self._rules.get(selector, ())
        return {decl.name: decl.value for decl in sorted(declarations)}

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and (
            depth == len(self._open) - 1 or depth >= self._innermost(scope_tags)
        )
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if self._block_depths[-1] == len(self._open):
                self._block_depths.pop()
            if len(self._open) > _MAX_DEPTH:
                self._mark_flattened_edge(element)

    @staticmethod
    def _mark_flattened_edge(element: Element) -> None:
        if element.tag in BLOCK_TAGS or element.tag in _TABLE_PART_TAGS:
            element.children.append(Element("div"))


def _is_displayed(element: Element) -> bool:
    if element.tag in _NON_RENDERED_TAGS:
        return False
    if "display" in element.style:
        return element.style["display"] != "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return "hidden" not in element.attributes and not is_closed_dialog


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
