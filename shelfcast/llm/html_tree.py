"""Parse HTML into an element tree, inferring omitted tags as browsers do. Malformed input never raises an error."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the parsing rules of the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp"
)
FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")
FOREIGN_TAGS = tag_set("math svg")

# Scope boundaries: the search for an open element to close stops at these tags.
_TABLE_SCOPE = tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("caption marquee object")
_INLINE_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS
_LIST_ITEM_SCOPE = _INLINE_SCOPE - tag_set("address div p")
_UNBOUNDED_SCOPE = frozenset()
_SCOPES = (_TABLE_SCOPE, _DEFAULT_SCOPE, _INLINE_SCOPE, _LIST_ITEM_SCOPE, BLOCK_TAGS)
_SCOPES_BY_TAG = {
    tag: [scope for scope in _SCOPES if tag in scope] for tag in _INLINE_SCOPE
}

# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _INLINE_SCOPE),
    "button": (tag_set("button"), _DEFAULT_SCOPE),
    "li": (tag_set("li"), _LIST_ITEM_SCOPE),
    "optgroup": (tag_set("optgroup option"), _INLINE_SCOPE),
    "option": (tag_set("option"), _INLINE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _LIST_ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _INLINE_SCOPE)),
}

# Matches a comment, tag or declaration. Unterminated markup consumes the rest of the page, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(page: str) -> Element:
    """Parse an HTML page and return the root of its tree, a synthetic element with an empty tag."""
    builder, position = _TreeBuilder(), 0
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP.search(page, position):
        builder.text(_decode_char_references(page[position : match.start()]))
        position = match.end()
        closing_slash, name, raw_attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing_slash:
            builder.end(tag)
        elif builder.start(tag, raw_attributes):
            if tag in ("listing", "pre", "textarea") and page.startswith(
                "\n", position
            ):
                position += 1
            if tag in RAW_TEXT_TAGS:
                raw_text = page[
                    position : _RAW_TEXT_END[tag].search(page, position).start()
                ]
                builder.text(
                    _decode_char_references(raw_text) if tag == "textarea" else raw_text
                )
                position += len(raw_text)
    builder.text(_decode_char_references(page[position:]))
    return builder.open[0]


class _TreeBuilder:
    """Maintains the stack of open elements, with depths indexed by tag and scope so lookups never scan the stack."""

    def __init__(self):
        self.open: list[Element | None] = [Element("")]
        self.depths: dict[str | frozenset[str], list[int]] = defaultdict(lambda: [0])

    def text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether it leaves a new element open."""
        if (
            tag == "head"
            or tag in ("body", "html")
            and self._find((tag,), _UNBOUNDED_SCOPE)
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _DEFAULT_SCOPE)
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self._end_from(len(self.open) - 1)
            if tag == "table":
                self._close(("table",), _DEFAULT_SCOPE)
        elif tag in TABLE_PART_TAGS and not self._return_to_parent_of(tag):
            return False
        attributes = {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if (
            tag in VOID_TAGS
            or raw_attributes.endswith("/")
            and (tag in FOREIGN_TAGS or self._find(FOREIGN_TAGS, BLOCK_TAGS))
        ):
            return False
        for key in (tag, *_SCOPES_BY_TAG.get(tag, ())):
            self.depths[key].append(len(self.open))
        self.open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._find(("p",), _DEFAULT_SCOPE):
            self.start(tag)
        if tag in TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in BLOCK_TAGS or tag in _DEFAULT_SCOPE or tag == "button":
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), _DEFAULT_SCOPE)
        elif tag not in ("body", "html") and not self._close((tag,), _INLINE_SCOPE):
            # Closing a formatting element from inside a nested block leaves the block open.
            if tag in FORMATTING_TAGS and self._find((tag,), _DEFAULT_SCOPE):
                self.open[self.depths[tag].pop()] = None

    def _return_to_parent_of(self, tag: str) -> bool:
        """Unwind the stack to a table part's parent, adding a row if a cell needs one. Return False outside a table."""
        table_depth, group_depth, row_depth = (
            self._find(tags, _TABLE_SCOPE)
            for tags in (("table",), ROW_GROUP_TAGS, ("tr",))
        )
        if not table_depth:
            return False
        parent_depth = max(
            table_depth,
            group_depth if tag == "tr" or tag in CELL_TAGS else 0,
            row_depth if tag in CELL_TAGS else 0,
        )
        self._end_from(parent_depth + 1)
        if tag in CELL_TAGS and not row_depth:
            self.start("tr")
        return True

    def _find(self, tags: Iterable[str], scope: frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        depth = max([self.depths[tag][-1] for tag in tags])
        return depth if depth >= self.depths[scope][-1] else 0

    def _close(self, tags: Iterable[str], scope: frozenset[str]) -> bool:
        if depth := self._find(tags, scope):
            self._end_from(depth)
        return depth > 0

    def _end_from(self, depth: int) -> None:
        """Close all elements at ``depth`` or deeper. None marks a formatting element closed before its descendants."""
        while len(self.open) > depth or self.open[-1] is None:
            if element := self.open.pop():
                for key in (element.tag, *_SCOPES_BY_TAG.get(element.tag, ())):
                    self.depths[key].pop()


def _decode_char_references(text: str) -> str:
    """Decode character references, first truncating long numeric ones to stay within Python's integer digit limit."""
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )
