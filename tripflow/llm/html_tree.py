"""Parse HTML into a tree of block elements and text runs, weighted by boilerplate hints in the markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Text density multipliers for blocks whose markup indicates possible or definite boilerplate, respectively.
DOUBTFUL, FURNITURE = 0.3, 0.01

# HTML elements and ARIA roles, grouped by their effect on text extraction.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PARAGRAPH_TAGS = frozenset(
    [*HEADING_TAGS, *"address caption dd dt figcaption li p pre summary td th".split()]
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr main menu nav "
    "ol section table tbody tfoot thead tr ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template textarea "
    "title video".split()
)
_NON_CONTENT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Keywords in class names and ids: boilerplate terms, generic layout terms, and prefixes of names that describe
# the article or its layout, such as tag-cookies or content-sidebar-wrap.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored sponsors subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form icons inner item left links list panel "
    "posts right section signup slot stories text thread top unit widget wrap wrapper".split()
)
_MODIFIER_PREFIXES = frozenset(
    "category content has is layout no tag topic with".split()
)
_PAGE_HEADERS = frozenset({"header", "site-header", "page-header"})
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text run between blocks if `tag` is empty. Counts include all descendants."""

    tag: str
    parent: "Node | None"
    children: list["Node"] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    classes: str | None = None
    weight: float = 1.0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0

    @property
    def is_container(self) -> bool:
        return bool(self.tag) and self.tag not in PARAGRAPH_TAGS

    def in_page_order(self) -> list["Node"]:
        nodes, stack = [], [self]
        while stack:
            nodes.append(node := stack.pop())
            stack += reversed(node.children)
        return nodes


def parse_page(html: str) -> Node:
    """Parse a page and return its body node, excluding hidden and non-content elements."""
    builder = _TreeBuilder()
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    for node in reversed(builder.body.in_page_order()[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.links += node.links
    return builder.body


class _TreeBuilder(HTMLParser):
    """Builds the tree of block elements. Inline elements add to the tag count of their enclosing text run."""

    def __init__(self):
        super().__init__()
        self.body = self._block = Node("body", None)
        self._open: list[tuple[str, Node, bool]] = []
        self._depth: Counter[str] = Counter()
        self._run: Node | None = None
        self._hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._run = None
            while not self._hidden and self._block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._block.tag)
        if tag in _VOID_TAGS:
            if tag == "br" and self._run:
                self._break_line()
            return
        attributes = dict(attrs)
        weight = self._weight(tag, attributes)
        is_inline_boilerplate = weight == FURNITURE and tag not in _BLOCK_TAGS
        is_excluded = (
            tag in _NON_CONTENT_TAGS
            or is_inline_boilerplate
            or bool(attributes)
            and _is_hidden(attributes)
        )
        self._open.append((tag, self._block, is_excluded))
        self._depth[tag] += 1
        self._hidden += is_excluded
        if self._hidden:
            return
        if tag in _BLOCK_TAGS:
            self._block = self._add(tag)
            self._block.weight, self._block.classes = weight, attributes.get("class")
        else:
            run = self._text_run()
            run.tags += 1
            run.links += tag == "a"

    def handle_endtag(self, tag):
        if self._depth[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._hidden and (self._run or not data.isspace()):
            run, n_chars = self._text_run(), len(data.strip())
            run.pieces.append(data)
            run.chars += n_chars
            run.link_chars += n_chars if self._depth["a"] else 0

    def _weight(self, tag: str, attributes: dict[str, str | None]) -> float:
        """Return the density multiplier, ignoring heading ids (which repeat the text) and code highlighting classes."""
        if (
            tag == "main"
            or tag in HEADING_TAGS
            or self._depth["pre"]
            or self._depth["code"]
        ):
            return 1.0
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
        is_header = tag == "header" or not _PAGE_HEADERS.isdisjoint(names)
        is_page_header = is_header and not (
            self._depth["article"] or self._depth["main"]
        )
        if is_page_header or attributes.get("role") in _NON_CONTENT_ROLES:
            return FURNITURE
        return min(
            [DOUBTFUL if tag == "form" else 1.0, *map(_boilerplate_weight, names)]
        )

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the text run on a second consecutive one."""
        pieces = self._run.pieces
        if pieces and pieces[-1].isspace() and "\v" in pieces[-2:]:
            self._run = None
        pieces.append("\v")

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._block, is_excluded = self._open.pop()
            self._depth[closed_tag] -= 1
            self._hidden -= is_excluded
            if closed_tag in _BLOCK_TAGS:
                self._run = None

    def _text_run(self) -> Node:
        self._run = self._run or self._add("")
        return self._run

    def _add(self, tag: str) -> Node:
        self._block.children.append(node := Node(tag, self._block))
        return node


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(_HIDDEN.search(attributes.get("style") or ""))


def _boilerplate_weight(name: str) -> float:
    """Weight a class name or id. The last word matters: related-posts is boilerplate, related-work may be content."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if _BOILERPLATE_WORDS.isdisjoint(words) or words[0] in _MODIFIER_PREFIXES:
        return 1.0
    return (
        FURNITURE
        if words[-1] in _BOILERPLATE_WORDS or words[-1] in _LAYOUT_WORDS
        else DOUBTFUL
    )
