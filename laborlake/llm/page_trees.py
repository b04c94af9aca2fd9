"""Lenient HTML parser that builds a tree of block elements with the text in the leaves."""

import re
from html import unescape

TEXT = "#text"

# HTML elements grouped by their role in a page.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl li dt dd figure figcaption address".split()
)
CONTAINER_TAGS = frozenset(
    "div section article main table caption thead tbody tfoot tr td th center details summary".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog fieldset".split()
)
UNRENDERED_TAGS = frozenset("""
    script style title template noscript noframes noembed
    textarea select datalist button iframe object svg canvas video audio
    """.split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html head body".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate rather than main content.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar header footer contentinfo
    sidebar side aside complementary widget related share sharing social
    cookie cookies consent notice newsletter subscribe signup popup modal
    comment comments reply replies discussion
    """.split())

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 100

_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in UNRENDERED_TAGS
}
_STATE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Letters between digits in a generated name such as c3ad9f must not match as a word.
_NAME_WORD = re.compile(
    r"(?:(?<![A-Za-z0-9])[a-z]++|(?<![A-Z0-9])[A-Z](?:[a-z]++|[A-Z]*+))(?![0-9]++[A-Za-z])"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node:
    """An element in the page tree. Adjacent leaves of the same kind, such as paragraphs, merge their ``blocks``."""

    __slots__ = (
        "tag",
        "label",
        "is_furniture",
        "children",
        "blocks",
        "link_chars",
        "slot",
    )

    def __init__(self, tag: str, label: str, is_boilerplate: bool = False):
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.children: list[Node] = []
        self.blocks: list[str] = []
        self.link_chars = 0
        self.slot = None

    def adopt(self, child: "Node") -> None:
        if len(child.children) == 1 and child.children[0].tag == TEXT:
            text_node = child.children.pop()
            child.blocks, child.link_chars = text_node.blocks, text_node.link_chars
        last_child = self.children[-1] if self.children else None
        is_same_kind = last_child and (last_child.label, last_child.is_furniture) == (
            child.label,
            child.is_furniture,
        )
        if is_same_kind and last_child.blocks and child.blocks:
            last_child.blocks += child.blocks
            last_child.link_chars += child.link_chars
        elif child.blocks or child.children or child.tag in CONTAINER_TAGS:
            self.children.append(child)


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's alignment label and whether it is marked as boilerplate or hidden."""
    if not attributes:
        return tag, tag in BOILERPLATE_TAGS
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    has_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", names)))
    )
    is_hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    label = ".".join([tag, *_NAME_PART.findall("".join(names.split()[:1]))]).lower()
    return label, tag in BOILERPLATE_TAGS or has_keyword or is_hidden


class _TreeBuilder:
    def __init__(self):
        self.open = [Node("body", "body")]
        self.pieces: list[str] = []
        self.link_chars = 0
        self.link_depth = 0
        self.after_break = False
        self.skipped: list[str] = []

    def add_text(self, text: str) -> None:
        if not self.skipped:
            self.pieces.append(unescape(text))
            self.link_chars += len(self.pieces[-1].strip()) if self.link_depth else 0
            self.after_break = self.after_break and text.isspace()

    def end_block(self) -> None:
        if self.pieces and (block := " ".join("".join(self.pieces).split())):
            text_node = Node(TEXT, TEXT)
            text_node.blocks, text_node.link_chars = [block], min(
                self.link_chars, len(block)
            )
            self.open[-1].adopt(text_node)
        self.pieces, self.link_chars, self.skipped = [], 0, []

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            closed_node = self.open.pop()
            self.open[-1].adopt(closed_node)
        if self.link_depth > depth:
            self.link_depth = 0

    def close(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return self.close_from(depth)
            if self.open[depth].tag in scope_tags:
                return None

    def block_tag(self, is_end: bool, tag: str, attributes: str) -> None:
        self.end_block()
        if is_end:
            return self.close({tag})
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if self.open[-1].tag == "p" or len(self.open) > _MAX_DEPTH:
            self.close_from(len(self.open) - 1)
        self.open.append(Node(tag, *_classify_element(tag, attributes)))

    def inline_tag(self, is_end: bool, tag: str, attributes: str) -> None:
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped = (
                    self.skipped[1:] if is_end else [tag, *self.skipped[:_MAX_DEPTH]]
                )
        elif tag == "a":
            self.link_depth = len(self.open) if "href" in attributes.lower() else 0
        elif tag == "hr" or (tag == "br" and self.after_break):
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif attributes and not (
            is_end
            or tag in VOID_TAGS
            or attributes.endswith("/")
            or self.open[-1].tag == "pre"
        ):
            self.skipped = [tag] if _classify_element(tag, attributes)[1] else []


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, stripping inline markup, decoding character references and collapsing whitespace.

    A single ``<br>`` becomes a space, and two in a row end the block. Missing end tags are inferred.
    """
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos, (slash, name, attributes) = markup.end(), markup.groups("")
        tag = name.lower()
        if tag in _BLOCK_TAGS:
            builder.block_tag(bool(slash), tag, attributes)
        elif tag not in UNRENDERED_TAGS:
            builder.inline_tag(bool(slash), tag, attributes)
        elif not (slash or attributes.endswith("/") or tag in unclosed_tags):
            if end_tag_match := _END_TAG_PATTERNS[tag].search(html, pos):
                pos = end_tag_match.end()
            elif tag in ("script", "style"):
                pos = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[pos:])
    builder.end_block()
    builder.close_from(1)
    return builder.open[0]
