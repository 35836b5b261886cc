"""CSS selector matching on a single HTML page, for use inside the page extraction task.

Spark's XML functions reject real-world HTML. This parser follows browser behaviour where it affects
selectors: omitted end tags are implied, unmatched ones are ignored, unclosed formatting elements are
reopened, and comments and scripts contain no elements. It makes a single pass and builds no DOM tree.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html import unescape
from html.entities import html5

# Element categories from the HTML standard.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
)
_FORMATTING_TAGS = {
    "a",
    "b",
    "big",
    "code",
    "em",
    "font",
    "i",
    "nobr",
    "s",
    "small",
    "strike",
    "strong",
    "tt",
    "u",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_FOREIGN_TAGS = {"svg", "math"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_CELL_TAGS = {"td", "th", "caption"}
_TABLE_PART_TAGS = _CELL_TAGS | {"tr", "tbody", "thead", "tfoot", "colgroup"}
_TABLE_SCOPE = {"table", "template"}
_SCOPE = _TABLE_SCOPE | _CELL_TAGS | {"object"}
_STRUCTURAL_TAGS = _BLOCK_TAGS | _TABLE_PART_TAGS | _SCOPE
_ITEM_SCOPE = _STRUCTURAL_TAGS - {"address", "div", "p"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, _STRUCTURAL_TAGS)),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, _ITEM_SCOPE)),
    **dict.fromkeys(("td", "th"), (_CELL_TAGS, _TABLE_SCOPE | {"tr"})),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (_TABLE_PART_TAGS, _TABLE_SCOPE)),
    "tr": (_CELL_TAGS | {"tr"}, _TABLE_SCOPE),
    "li": ({"li", "p"}, _ITEM_SCOPE),
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "option": ({"option"}, {"select"}),
}
# End tag -> scope boundaries that stop the search for its start tag. Other tags stop at any structural element.
_END_SCOPES = {
    **dict.fromkeys(_BLOCK_TAGS | _FORMATTING_TAGS, _SCOPE),
    **dict.fromkeys(_TABLE_PART_TAGS | _TABLE_SCOPE, _TABLE_SCOPE),
    "li": _SCOPE | {"ul", "ol"},
}
# Limit the cache size: parsed tags use at least ten times the memory of their source text.
_MAX_CACHED_CHARS = 250_000

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+"""
_RAW_ELEMENT = "|".join(
    rf"{name}(?=[\s/>]).*?(?=</{name}[\s/>]|\Z)" for name in _RAW_TEXT_TAGS
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?=.))[^>]*+>?"
_TOKEN = re.compile(
    rf"(<(?:/[a-z]++>|{_RAW_ELEMENT}|/?[a-z]{_ATTRIBUTES}>?|{_COMMENT}))", _FLAGS
)
_TAG = re.compile(rf"<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>(.*)", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ENTITY = re.compile(r"&(#[0-9]+;?|#x[0-9a-f]+;?|[a-z][a-z0-9]*[;=]?)", _FLAGS)
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_SELECTOR = re.compile(
    r"((?:\s*+(?:[\w-]++|\*|(?=\.))(?:\.[\w-]++)*+)+)(?:::(text)|::attr\(([^\s()]+)\))?\s*"
)


class Record(list):
    """Field values of a page or row. Matches inside a row also propagate to its enclosing (`outer`) rows."""

    outer: "Record | None" = None

    def fill(self, index: int, value: str) -> list[tuple["Record", int]]:
        """Set a field on this and enclosing records where it is unset, and return the updated (record, index) pairs."""
        record, filled_slots = self, []
        while record is not None and record[index] is None:
            record[index] = value
            filled_slots.append((record, index))
            record = record.outer
        return filled_slots


@dataclass
class _Tag:
    """A parsed markup token. Comments and truncated tags have an empty name."""

    name: str
    is_end: bool
    is_self_closed: bool
    attributes: dict[str, str]
    raw_text: str
    matching_steps: int


class SelectorMatcher:
    """Extracts a page's rows, the `row_fields` from each row's descendants, and the `page_fields`.

    A selector is a chain of descendant steps such as `td.price span.big.bold`. A field selector ends
    in `::text` (the first text node directly inside any match) or `::attr(name)`.

    Each step is assigned one bit. For the page and each enclosing row, an open element stores a
    bitmask of the steps that its descendants may match next.
    """

    def __init__(
        self,
        rows: str | None,
        row_fields: Sequence[str] = (),
        page_fields: Sequence[str] = (),
    ):
        self._steps: list[tuple[str, set[str]]] = []
        self._fields: list[tuple[int, int, str | None]] = []
        self._known_tags: dict[str, _Tag] = {}
        self._known_characters = 0
        self._row_width = len(row_fields)
        self._page_width = len(page_fields)
        first_row_step, self._last_row_step = self._add(rows, None) if rows else (0, 0)
        self._row_start = sum(
            self._add(field, index)[0] for index, field in enumerate(row_fields)
        )
        self._page_start = first_row_step + sum(
            self._add(field, index)[0] for index, field in enumerate(page_fields)
        )
        self._last_steps = self._last_row_step + sum(bit for bit, _, _ in self._fields)
        # Stack of open elements: (tag, records with their step bitmasks, fields waiting for the element's text).
        self._open: list[
            tuple[_Tag, list[tuple[Record, int]], Sequence[tuple[Record, int]]]
        ] = []
        self._depths: dict[str, list[int]] = {}
        self._to_reopen: dict[str, _Tag] = {}
        self._rows: list[Record] = []

    def match(self, html: str | None) -> tuple[list[Record], Record]:
        """Return the row records in document order and the page record. Unmatched fields are None."""
        page = Record([None] * self._page_width)
        self._open = open_elements = [
            (self._read_tag(""), [(page, self._page_start)], ())
        ]
        self._depths, self._to_reopen, self._rows, text_slots = (
            defaultdict(list),
            {},
            [],
            (),
        )
        parts = _TOKEN.split((html or "").replace("\r\n", "\n").replace("\r", "\n"))
        for token, text in zip(parts[1::2], parts[2::2]):
            tag = self._known_tags.get(token) or self._read_tag(token)
            if not tag.is_end:
                text_slots = ()
                self._start(tag)
            elif self._end(tag.name):
                text_slots = ()
            if text or tag.raw_text:
                self._reopen_formatting()
                text_slots = text_slots or [
                    slot
                    for record, index in open_elements[-1][2]
                    for slot in record.fill(index, "")
                ]
                for record, index in text_slots:
                    record[index] += tag.raw_text or _decode_entities(text)
        return self._rows, page

    def _add(self, selector: str, field_index: int | None) -> tuple[int, int]:
        """Assign a bit to each step of a selector and return the first and last bits."""
        selector_match = _SELECTOR.fullmatch(selector)
        if not selector_match or (field_index is None) == bool(
            selector_match[2] or selector_match[3]
        ):
            raise ValueError(
                f"not a valid {'row' if field_index is None else 'field'} selector: {selector!r}"
            )
        first_bit = 1 << len(self._steps)
        for name, *classes in (step.split(".") for step in selector_match[1].split()):
            self._steps.append((name.lower().strip("*"), set(classes)))
        last_bit = 1 << (len(self._steps) - 1)
        if field_index is not None:
            self._fields.append(
                (last_bit, field_index, selector_match[3] and selector_match[3].lower())
            )
        return first_bit, last_bit

    def _read_tag(self, token: str) -> _Tag:
        """Parse a token and cache the result, since pages from one site repeat the same few tags."""
        tag_match = _TAG.fullmatch(token)
        slash, name, attribute_text, raw_text = (
            tag_match.groups() if tag_match else ("", "", "", "")
        )
        name, attributes = name.lower(), {}
        for key, *value in _ATTRIBUTE.findall(attribute_text):
            attributes.setdefault(
                key.lower(), _ENTITY.sub(_decode_attribute_entity, "".join(value))
            )
        classes = set(re.findall(r"\S+", attributes.get("class", ""), re.ASCII))
        step_matches = (
            step_name in ("", name) and step_classes <= classes
            for step_name, step_classes in self._steps
        )
        raw_text = (
            _decode_entities(raw_text) if name in ("title", "textarea") else raw_text
        )
        is_self_closed = _ATTRIBUTE.sub(" ", attribute_text).endswith("/")
        tag = _Tag(
            name,
            bool(slash),
            is_self_closed,
            attributes,
            raw_text,
            sum(is_match << bit for bit, is_match in enumerate(step_matches)),
        )
        if len(token) < 1_000 and token not in self._known_tags:
            self._remember(token, tag)
        return tag

    def _remember(self, token: str, tag: _Tag) -> None:
        """Cache a tag, clearing the cache if full: many scripts and links occur only once, and common tags are soon re-cached."""
        if self._known_characters + len(token) > _MAX_CACHED_CHARS:
            self._known_tags, self._known_characters = {}, 0
        self._known_tags[token] = tag
        self._known_characters += len(token)

    def _start(self, tag: _Tag) -> None:
        if tag.name in _IMPLIED_END_TAGS:
            tags_to_close, scope = _IMPLIED_END_TAGS[tag.name]
            while depth := self._in_scope(tags_to_close, scope):
                self._close_from(depth)
            if tag.name in _HEADING_TAGS and self._open[-1][0].name in _HEADING_TAGS:
                self._pop()
        if tag.name in _TABLE_PART_TAGS:
            self._to_reopen.clear()
            if self._open[-1][0].name == "table" and tag.name in ("tr", "td", "th"):
                self._push(self._read_tag("<tbody>"))
        elif self._to_reopen and tag.name not in _BLOCK_TAGS:
            self._to_reopen.pop(tag.name, None)
            self._reopen_formatting()
        if tag.name:
            self._push(tag)

    def _end(self, name: str) -> bool:
        """Handle an end tag and return whether it terminates the preceding text node."""
        if name in ("body", "html") or (
            self._to_reopen and self._to_reopen.pop(name, None)
        ):
            return False
        if self._open[-1][0].name != name:
            depth = self._in_scope(
                _HEADING_TAGS if name in _HEADING_TAGS else (name,),
                _END_SCOPES.get(name, _STRUCTURAL_TAGS),
            )
            if not depth:
                return name in ("p", "br")
            self._close_from(depth + 1)
        self._pop()
        if self._to_reopen and name in _CELL_TAGS:
            self._to_reopen.clear()
        return True

    def _innermost(self, names: Iterable[str]) -> int:
        """Return the depth of the innermost open element named in `names`, or 0 if there is none."""
        depth = 0
        for name in names:
            if (depths := self._depths.get(name)) and depths[-1] > depth:
                depth = depths[-1]
        return depth

    def _in_scope(self, names: Iterable[str], scope: Iterable[str]) -> int:
        """Like `_innermost`, but return 0 if a `scope` boundary element is open inside the match."""
        depth = self._innermost(names)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _pop(self) -> _Tag:
        tag = self._open.pop()[0]
        self._depths[tag.name].pop()
        return tag

    def _close_from(self, depth: int) -> None:
        """Close elements with missing end tags. Formatting elements are reopened later, unless their table cell closes."""
        while len(self._open) > depth:
            tag = self._pop()
            if tag.name in _FORMATTING_TAGS:
                self._to_reopen[tag.name] = tag
            elif tag.name in _CELL_TAGS:
                self._to_reopen.clear()

    def _reopen_formatting(self) -> None:
        while self._to_reopen:
            self._push(self._to_reopen.popitem()[1])

    def _push(self, tag: _Tag) -> None:
        """Open an element, advancing the selectors that it matches."""
        scopes, pending_text_slots = self._open[-1][1], ()
        if tag.matching_steps:
            parent_scopes = scopes
            scopes = []
            pending_text_slots = []
            starts_row = False
            for record, enabled_steps in parent_scopes:
                matched_steps = enabled_steps & tag.matching_steps
                completed_steps = matched_steps & self._last_steps
                scopes.append(
                    (record, enabled_steps | (matched_steps - completed_steps) << 1)
                )
                if completed_steps & self._last_row_step:
                    starts_row = True
                for bit, index, attribute in self._fields if completed_steps else ():
                    if completed_steps & bit and record[index] is None:
                        if not attribute:
                            pending_text_slots.append((record, index))
                        elif attribute in tag.attributes:
                            record.fill(index, tag.attributes[attribute])
            if starts_row:
                scopes = self._with_new_row(scopes)
        # Self-closing syntax only takes effect in SVG and MathML.
        is_self_closed = tag.is_self_closed and (
            tag.name in _FOREIGN_TAGS or self._in_scope(_FOREIGN_TAGS, _STRUCTURAL_TAGS)
        )
        if tag.name not in _VOID_TAGS and not is_self_closed:
            self._depths[tag.name].append(len(self._open))
            self._open.append((tag, scopes, pending_text_slots))

    def _with_new_row(
        self, scopes: list[tuple[Record, int]]
    ) -> list[tuple[Record, int]]:
        """Add a row and return the updated scopes, keeping only the innermost row for each step bitmask."""
        page_scope, *row_scopes = scopes
        row = Record([None] * self._row_width)
        row.outer = row_scopes[-1][0] if row_scopes else None
        self._rows.append(row)
        records_by_steps = {
            enabled_steps: record
            for record, enabled_steps in (*row_scopes, (row, self._row_start))
        }
        return [
            page_scope,
            *(
                (record, enabled_steps)
                for enabled_steps, record in records_by_steps.items()
            ),
        ]


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value, leaving URL parameters such as `&copy=1` and `&region` unchanged."""
    return (
        _decode_entities(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )
