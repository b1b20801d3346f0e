"""Lenient HTML parser that builds a block-level DOM, flattening inline markup into block text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Text content elements, as opposed to layout elements.
FLOW_TAGS = {
    TEXT,
    *HEADINGS,
    *"p pre blockquote ul ol li dl dt dd figure figcaption address".split(),
}

_TABLE_TAGS = set("caption tbody td tfoot th thead tr".split())
_LAYOUT_TAGS = set(
    """article aside center details dialog div fieldset footer form header hgroup legend main menu
    nav section summary table""".split()
)
_BLOCK_TAGS = FLOW_TAGS | _TABLE_TAGS | _LAYOUT_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_IMPLIED_END_TAGS = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)

# Tags, ARIA roles and class name keywords that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    search share sharing sidebar social sponsor sponsored subscribe""".split()
)
_STATE_WORDS = {"has", "no", "with", "without", "tag", "category"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d\w*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_DEPTH = 100
_OUTLINE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(HEADINGS | _HIDDEN_TAGS))})(?=[\s/>]).*?(</\1\s*>|\Z)",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(eq=False)
class Node:
    """A block element, or a text node with a count of the characters inside links."""

    tag: str
    style: str = ""
    parent: Node | None = None
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list[Node] = field(default_factory=list)

    def ancestors(self) -> Iterator[Node]:
        """Yield ancestor elements from the parent up to the root."""
        node = self
        while node := node.parent:
            yield node


class Page(HTMLParser):
    """A parsed page with a ``root``, a ``title`` and text nodes (``texts``) in document order.

    Missing and unmatched end tags are tolerated. As in a browser, nesting beyond a maximum depth
    is flattened without losing text.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.root = Node("body")
        self.title = ""
        self.texts = []
        self._open: list[tuple[str, Node, int]] = [("", self.root, 0)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = self._unseen = 0
        self.feed(html)
        # close() would emit a truncated tag at the end of the page as text.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS and not self._unseen:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                if self._open[-1][1].tag == implied_end_tag:
                    self.handle_endtag(implied_end_tag)
        _, node, depth = self._open[-1]
        attributes = {name: value or "" for name, value in attrs if name != "href"}
        is_boilerplate = tag in _BOILERPLATE_TAGS or _is_boilerplate(tag, attributes)
        if (tag in _BLOCK_TAGS or is_boilerplate) and not self._unseen:
            self._end_run()
            if depth < _MAX_DEPTH:
                node = Node(tag, _get_style_key(attributes), node, is_boilerplate)
                depth = depth + 1
        self._open.append((tag, node, depth))
        self._open_tags[tag] += 1
        self._unseen += tag in _HIDDEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        if tag in _BLOCK_TAGS and not self._unseen:
            self._end_run()
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_run()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            self._unseen -= closed_tag in _HIDDEN_TAGS

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            self._link_chars += len(data) if self._open_tags["a"] else 0
        elif self._open_tags["title"]:
            self.title += data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. Older Python versions would raise."""
        return self.parse_bogus_comment(i, report)

    def _end_run(self) -> None:
        """Flush buffered text to the tree. Elements are attached once they first contain text."""
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._link_chars, len(text))
            node = Node(
                TEXT, parent=self._open[-1][1], text=text, link_chars=link_chars
            )
            self.texts.append(node)
            while node.parent and node.parent.children[-1:] != [node]:
                node.parent.children.append(node)
                node = node.parent
        self._run, self._link_chars = [], 0


def extract_outline(html: str) -> str:
    """Extract the title, headings, comments and hidden elements; all HTML if a tag is unclosed."""
    matches = list(_OUTLINE.finditer(html))
    return (
        html
        if matches and matches[-1][2] == ""
        else "".join(match[0] for match in matches)
    )


def _get_style_key(attributes: dict[str, str]) -> str:
    """Return the first class name, or else the id, without its page-specific numeric suffix."""
    names = (attributes.get("class") or attributes.get("id", "")).split()
    return re.sub(r"[-_]\d+$", "", names[0]) if names else ""


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    # Avoid false positives: heading ids derive from their text, and a table "header" is content.
    if not attributes or tag not in _BLOCK_TAGS or tag in (*HEADINGS, "tr", "th"):
        return False
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return any(
        words & _BOILERPLATE_WORDS and not words & _STATE_WORDS for words in word_sets
    )
