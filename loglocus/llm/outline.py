"""Parse an HTML page into an *outline*: a tree of layout nodes and the text blocks they contain.

Any string can be parsed; unclosed and unmatched tags are repaired much as a browser would repair them.
"""

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

# Node kinds, inferred from the markup. FLOW is part of running text, such as a list, and BOX is a generic container.
# PROSE has a content-like class or id, and ARTICLE a content tag or role. A HEADER counts as content only inside an
# article. SUSPECT is a form or has a boilerplate-like class or id, and FURNITURE has a boilerplate tag or role.
FLOW, HEADLINE, BOX, PROSE, ARTICLE, HEADER, SUSPECT, FURNITURE = range(8)

# HTML tags and ARIA roles, grouped by content type.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = (
    set("p li dt dd pre figcaption caption summary".split()) | _HEADING_TAGS
)
_TABLE_TAGS = set("table tr td th".split())
_FLOW_TAGS = (
    set("ul ol dl blockquote figure hgroup".split()) | _TABLE_TAGS | _PARAGRAPH_TAGS
)
_BOILERPLATE_TAGS = set("nav aside footer menu dialog search".split())
_BLOCK_TAGS = (
    set("div section article main header form fieldset center address details".split())
    | _FLOW_TAGS
    | _BOILERPLATE_TAGS
)
_IGNORED_TAGS = set(
    "button select label svg template canvas object video audio".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords commonly found in class names and ids.
_CONTENT_KEYWORDS = set("article content entry main post story text".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright discussion disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Outline(NamedTuple):
    """Parallel lists in document order. Each node (0 is the root) has a parent, label, kind and child tags
    (``styles``). Each text block has a containing node (``holders``), its text and a non-link character count.
    """

    parents: list[int]
    labels: list[str]
    kinds: list[int]
    styles: list[list[str]]
    holders: list[int]
    texts: list[str]
    plain_chars: list[int]


def parse_outline(html: str) -> Outline:
    """Parse an HTML page. Plain paragraphs and subheadings become text blocks of their parent rather than nodes."""
    parser = _OutlineParser()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    _mark_paragraph_containers(parser.outline)
    return parser.outline


class _OutlineParser:
    def __init__(self):
        self.outline = Outline([-1], [""], [BOX], [[]], [], [], [])
        # Stack of open elements as (tag, node) pairs. The node is None for elements whose text is ignored.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        if self._open[-1][1] is not None and (self._pending or text.strip()):
            # Replace overlong numeric character references, which can exceed Python's digit limit for int conversion.
            self._pending.append(
                unescape(re.sub(r"&#0*+\d{8,};?|&#0{99,}", "\ufffd", text))
                if "&" in text
                else text
            )
            self._link_chars += (
                len(text) if self._in_link and not self._open_tags["h1"] else 0
            )
            self._after_break = self._after_break and text.isspace()

    def end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.outline.holders.append(
                next(node for _, node in reversed(self._open) if node is not None)
            )
            self.outline.texts.append(text)
            self.outline.plain_chars.append(max(len(text) - self._link_chars, 0))
        self._pending, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            if tag in ("br", "hr") and self._open[-1][1] is not None:
                self._break_line(tag)
            return
        self._in_link = self._in_link or tag == "a"
        label, kind = _get_label_and_kind(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        parent_tag, node = self._open[-1]
        if kind is None or node is None:
            node = None
        elif (
            tag in _BLOCK_TAGS
            or kind >= ARTICLE
            and parent_tag not in _PARAGRAPH_TAGS
            and not self._pending
        ):
            self.end_block()
            node = self._enter(node, tag, label, kind)
        elif not self._open_tags[tag]:
            return
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS and self._pending:
            self._in_link = False
        if tag == "p" and not self._open_tags[tag]:
            self.end_block()
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            closed_tag, node = self._open[-1]
            if node is not None and (
                closed_tag in _BLOCK_TAGS or node != self._open[-2][1]
            ):
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _break_line(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace; end the block on two in a row or on ``<hr>``."""
        if tag == "hr" or self._after_break:
            self.end_block()
            self._mark_layout_table(self._open[-1][1])
        self.add_text(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self.end("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.end(self._open[-1][0])

    def _enter(self, parent: int, tag: str, label: str, kind: int) -> int:
        parents, labels, kinds, child_tags = self.outline[:4]
        child_tags[parent].append(tag)
        if tag in ("p", "h1") or kind >= BOX:
            self._mark_layout_table(parent)
        if kind == FLOW and label in _PARAGRAPH_TAGS:
            return parent
        for column, value in zip(
            (parents, labels, kinds, child_tags), (parent, label, kind, []), strict=True
        ):
            column.append(value)
        return len(parents) - 1

    def _mark_layout_table(self, node: int) -> None:
        """Reclassify enclosing table nodes as BOX: cells with paragraphs or containers indicate a layout table."""
        parents, labels, kinds = self.outline[:3]
        while kinds[node] == FLOW and labels[node].partition(" ")[0] in _TABLE_TAGS:
            kinds[node], node = BOX, parents[node]


def _mark_paragraph_containers(outline: Outline) -> None:
    """Reclassify sibling BOX nodes as paragraphs (FLOW) if they all share a label and contain only text."""
    containers_by_parent = defaultdict(list)
    for node, parent in enumerate(outline.parents):
        if outline.kinds[node] == BOX and parent > 0:
            containers_by_parent[parent].append(node)
    for siblings in containers_by_parent.values():
        have_same_label = (
            len(siblings) > 1
            and len({outline.labels[sibling] for sibling in siblings}) == 1
        )
        if have_same_label and not any(outline.styles[sibling] for sibling in siblings):
            for sibling in siblings:
                outline.kinds[sibling] = FLOW


def _get_label_and_kind(tag: str, attributes: str) -> tuple[str, int | None]:
    """Return a label for matching the element across pages, and its kind (None if it is hidden or ignored)."""
    label, role, keywords = tag, "", set()
    if attributes:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        style = values.get("style", "").replace(" ", "").lower()
        if (
            "hidden" in values
            or "display:none" in style
            or "visibility:hidden" in style
        ):
            return tag, None
        role = values.get("role") or values.get("itemprop")
        # Ignore heading ids, which are usually generated from the heading text.
        element_id = "" if tag in _HEADING_TAGS else values.get("id", "")
        if names := element_id.split() + values.get("class", "").split():
            # Drop serial numbers and trailing classes, which often differ from page to page.
            label = re.sub(r"\d{3,}", "", " ".join([tag, *names[:2]]))
            names = (
                name
                for name in names
                if not name.startswith(("has-", "no-", "with-", "tag-", "category-"))
            )
            keywords = {
                word.lower()
                for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(names))
            }
    return label, (
        None if tag in _IGNORED_TAGS else _classify_element(tag, role, keywords)
    )


def _classify_element(tag: str, role: str | None, keywords: set[str]) -> int:
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return FURNITURE
    if tag == "form" or keywords & _BOILERPLATE_KEYWORDS:
        return SUSPECT
    if tag in ("article", "main") or role in ("article", "main", "articleBody"):
        return ARTICLE
    if tag == "h1":
        return HEADLINE
    if keywords & _CONTENT_KEYWORDS and tag not in _PARAGRAPH_TAGS:
        return PROSE
    if tag in _FLOW_TAGS:
        return FLOW
    return HEADER if tag == "header" or "header" in keywords else BOX
