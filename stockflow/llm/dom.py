"""HTML parsing into block trees, and pairwise tree alignment."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import xxhash

MAX_DEPTH = 100
TEXT_TAG = "#text"

# HTML elements grouped by layout role. All others are inline and do not split a block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """An element with child blocks, or a leaf with ``text``.

    ``label`` is the tag and first class, ``prose`` is the number of characters outside links, and
    ``suspect`` flags an element that looks like boilerplate but may also wrap the whole page.
    """

    label: str
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    text_hash: int = 0
    prose: int = 0
    suspect: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Block"]:
        """Yield this block and its descendants in document order."""
        stack = [self]
        while stack:
            block = stack.pop()
            yield block
            stack.extend(reversed(block.children))


def parse_html(html: str) -> Block:
    """Parse possibly malformed HTML into a tree of its visible text, excluding BOILERPLATE_TAGS.

    Elements nested deeper than MAX_DEPTH are flattened; their text is kept.
    """
    builder = _TreeBuilder()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    return builder.finish()


def align_trees(left: Block, right: Block) -> list[tuple[Block, Block]]:
    """Align two trees using simple tree matching and return the matched block pairs.

    Maximizes the number of same-label pairs while preserving order and nesting. Pairs with equal
    text score double, so that a constant line aligns with its counterpart among varying siblings.
    """
    return _match_subtrees(left, right)[1]


def _match_subtrees(left: Block, right: Block) -> tuple[int, list[tuple[Block, Block]]]:
    if not (left.children and right.children):
        return 1 + (left.text_hash == right.text_hash), [(left, right)]
    # Each DP cell stores its score and a linked list of the matches that produced it.
    prev_row = [(0, None)] * (len(right.children) + 1)
    for left_child in left.children:
        row = [prev_row[0]]
        for column, right_child in enumerate(right.children):
            best = (
                row[-1]
                if row[-1][0] > prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            if left_child.label == right_child.label:
                score, pairs = _match_subtrees(left_child, right_child)
                if prev_row[column][0] + score > best[0]:
                    best = prev_row[column][0] + score, (pairs, prev_row[column][1])
            row.append(best)
        prev_row = row
    score, backpointer = prev_row[-1]
    matched = [(left, right)]
    while backpointer:
        pairs, backpointer = backpointer
        matched += pairs
    return score + 1, matched


class _TreeBuilder:
    def __init__(self) -> None:
        self._tags, self._blocks, self._hidden = ["#root"], [Block("#root")], [False]
        self._run: list[str] = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._hidden[-1]:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._run.append(text)
        self._linked += len(text) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            while self._tags[-1] == "p" or self._tags[-1] in IMPLICITLY_CLOSED_TAGS.get(
                tag, ()
            ):
                self._pop()
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.add_text(" ")
        elif tag in BLOCK_TAGS or not (
            tag in VOID_TAGS or tag in IMPLIED_TAGS or attributes.endswith("/")
        ):
            self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self._end_run()
            self._in_link = False
        if tag in self._tags:
            while self._pop() != tag:
                pass

    def finish(self) -> Block:
        while len(self._tags) > 1:
            self._pop()
        self._end_run()
        return self._blocks[0]

    def _push(self, tag: str, attributes: str) -> None:
        label, hidden, maybe_boilerplate = _classify_element(tag, attributes)
        if len(self._tags) < MAX_DEPTH and (
            tag in BLOCK_TAGS or hidden or tag in self._tags
        ):
            self._tags.append(tag)
            self._blocks.append(Block(label, suspect=maybe_boilerplate))
            self._hidden.append(hidden or self._hidden[-1])

    def _pop(self) -> str:
        if self._tags[-1] in BLOCK_TAGS:
            self._end_run()
        tag = self._tags.pop()
        block = self._blocks.pop()
        _ = self._hidden.pop()
        if len(block.children) == 1 and block.children[0].label == TEXT_TAG:
            block.children[0].label, block.children[0].suspect = (
                block.label,
                block.suspect,
            )
            block = block.children[0]
        if block.text or block.children:
            self._blocks[-1].children.append(block)
        return tag

    def _end_run(self) -> None:
        if not self._run or self._hidden[-1]:
            return
        if text := " ".join("".join(self._run).split()):
            text_hash = xxhash.xxh3_64_intdigest(text.encode())
            non_link_chars = len(text) - self._linked
            self._blocks[-1].children.append(
                Block(TEXT_TAG, [], text, text_hash, max(non_link_chars, 0))
            )
        self._run, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label, whether its text is excluded, and whether it may be boilerplate."""
    hidden = tag in BOILERPLATE_TAGS
    maybe_boilerplate = tag in ("form", "header")
    if not attributes:
        return tag, hidden, maybe_boilerplate
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    hidden |= "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    maybe_boilerplate |= not BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", identifiers)
    )
    first_class = re.sub(r"[-_][0-9]+", "", attrs.get("class", "")).split()[:1]
    return (
        ".".join([tag, *first_class]),
        hidden,
        maybe_boilerplate and tag not in HEADING_TAGS,
    )
