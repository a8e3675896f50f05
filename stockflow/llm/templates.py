"""Site templates for content extraction: a seed DOM tree, constant blocks and a content slot."""

import json
from collections import Counter
from collections.abc import Collection, Iterator, Mapping

from stockflow.llm.dom import HEADING_TAGS, Block, align_trees, parse_html

KEPT_REPEATS = 6
MAX_SEED_BLOCKS = 2000
DOMINANT_SHARE = 0.6
HEADLINE_SHARE = 0.2

# Elements that are parts of an article rather than wrappers around one.
ARTICLE_TAGS = frozenset("blockquote details dl figure ol p pre ul".split())


def parse_without_boilerplate(html: str) -> Block:
    """Parse a page and remove the blocks whose markup identifies them as boilerplate.

    A suspect block is kept if it contains the headline and more prose than exists outside all
    suspect blocks, such as a page-wide form. Headings in an article's own header are also kept.
    """
    root = parse_html(html)
    prose_totals = _subtree_totals(root, {block: block.prose for block in root.walk()})
    non_suspect_length = _non_suspect_prose_length(root)

    def wraps_article(block: Block) -> bool:
        has_headline = any(node.tag in ("h1", "main") for node in block.walk())
        return (
            has_headline
            and block.tag != "header"
            and prose_totals[block] > non_suspect_length
        )

    for block in root.walk():
        retained_children = []
        for child in block.children:
            if not child.suspect or wraps_article(child):
                retained_children.append(child)
            elif child.tag == "header" and block.tag in ("article", "section"):
                retained_children += [
                    node for node in child.walk() if node.tag in HEADING_TAGS
                ]
        block.children = retained_children
    return root


def serialize_tree(root: Block) -> str:
    """Serialize a tree to JSON for alignment: labels, text hashes and prose lengths, no text."""

    def to_nested_list(block: Block) -> list:
        return [
            block.label,
            block.text_hash,
            block.prose,
            [*map(to_nested_list, block.children)],
        ]

    return json.dumps(to_nested_list(root), separators=(",", ":"))


def deserialize_tree(shape: str) -> Block:
    """Rebuild a tree, without its text, from the output of :func:`serialize_tree`."""

    def build_block(label: str, text_hash: int, prose: int, children: list) -> Block:
        return Block(
            label, [build_block(*child) for child in children], "", text_hash, prose
        )

    return build_block(*json.loads(shape))


def outline(shape: str) -> str:
    """Prune a serialized page tree for use as the template seed of its host.

    Long runs of same-label siblings keep only their ends, and very large pages keep only their
    upper levels, which bounds the cost of aligning a page. Unmatched blocks count as varying.
    """
    root = deserialize_tree(shape)
    level, remaining = [root], MAX_SEED_BLOCKS
    while level:
        for block in level:
            block.children = list(_trim_repeated_siblings(block.children))[:remaining]
            remaining -= len(block.children)
        level = [child for block in level for child in block.children]
    return serialize_tree(root)


class Template:
    """A site template built from an :func:`outline`, with blocks indexed in document order."""

    def __init__(self, seed: str) -> None:
        self.root = deserialize_tree(seed)
        self._numbers = {block: index for index, block in enumerate(self.root.walk())}
        seed_slot = _find_content_block(
            self.root, {block: block.prose for block in self._numbers}
        )
        self._article = {block.text_hash: block.prose for block in seed_slot.walk()}

    def evidence(self, page: Block) -> Iterator[tuple[int, bool, int]]:
        """Yield (index, whether the text matches the seed, varying prose length) per aligned block.

        A duplicate of the seed's article yields nothing, as it cannot separate template from
        content.
        """
        shared_hashes = self._article.keys() & {
            block.text_hash for block in page.walk()
        }
        if sum(map(self._article.get, shared_hashes)) > DOMINANT_SHARE * sum(
            self._article.values()
        ):
            return
        page_to_seed = {
            page_block: seed_block
            for seed_block, page_block in align_trees(self.root, page)
        }
        for page_block, seed_block in page_to_seed.items():
            is_same_text = (
                bool(page_block.text_hash)
                and page_block.text_hash == seed_block.text_hash
            )
            unmatched = (
                child for child in page_block.children if child not in page_to_seed
            )
            varying_length = page_block.prose + sum(
                block.prose for child in unmatched for block in child.walk()
            )
            yield self._numbers[seed_block], is_same_text, (
                0 if is_same_text else varying_length
            )

    def slot(self, varying_lengths: Mapping[int, int]) -> Block:
        """Return the content slot: the block where the site's varying prose is concentrated."""
        weights = {
            block: varying_lengths.get(index, 0)
            for block, index in self._numbers.items()
        }
        return _find_content_block(self.root, weights)

    def extract(
        self, page: Block, constant_indices: Collection[int], slot: Block
    ) -> str:
        """Extract the page's headline and the text in its content slot, excluding constant blocks.

        If a different layout leaves the slot empty, fall back to the page's own content block.
        """
        seed_to_page = dict(align_trees(self.root, page))
        for seed_block, page_block in seed_to_page.items():
            if (
                self._numbers[seed_block] in constant_indices
                and page_block.text_hash == seed_block.text_hash
            ):
                page_block.text, page_block.prose = "", 0
        content_block = seed_to_page.get(slot, page)
        if content_block is page or not any(
            block.prose for block in content_block.walk()
        ):
            content_block = _find_content_block(
                page, {block: block.prose for block in page.walk()}
            )
        blocks = list(_drop_link_lists(content_block))
        if not any(block.tag == "h1" for block in blocks):
            blocks[:0] = _find_preceding_headline(page, content_block)
        return " ".join(block.text for block in blocks if block.text)


def _find_content_block(root: Block, weights: Mapping[Block, int]) -> Block:
    """Descend from the root while a single child contains the article."""
    totals = _subtree_totals(root, weights)
    article_totals = _subtree_totals(
        root, {b: totals[b] for b in totals if b.tag == "article"}
    )
    headline_totals = _subtree_totals(
        root, {b: totals[b] for b in totals if b.tag == "h1"}
    )

    def contains_article(child: Block, parent: Block) -> bool:
        if article_totals[child] and article_totals[child] == article_totals[parent]:
            if (
                headline_totals[child]
                or totals[child] >= HEADLINE_SHARE * totals[parent]
            ):
                return True
        has_headline_and_body = 0 < 2 * headline_totals[child] < totals[child]
        if (
            totals[child]
            <= (HEADLINE_SHARE if has_headline_and_body else DOMINANT_SHARE)
            * totals[parent]
        ):
            return False
        same_label_count = sum(
            sibling.label == child.label and totals[sibling] > 0
            for sibling in parent.children
        )
        is_repeated = same_label_count > 1 and child.label not in ("div", "td", "tr")
        return (
            bool(child.children) and child.tag not in ARTICLE_TAGS and not is_repeated
        )

    current = root
    while current.tag != "article":
        candidates = [
            child for child in current.children if contains_article(child, current)
        ]
        if not candidates:
            break
        current = max(
            candidates, key=lambda child: (headline_totals[child] > 0, totals[child])
        )
    return current


def _subtree_totals(root: Block, weights: Mapping[Block, int]) -> dict[Block, int]:
    totals = {}
    for block in reversed(list(root.walk())):
        totals[block] = weights.get(block, 0) + sum(map(totals.get, block.children))
    return totals


def _non_suspect_prose_length(block: Block) -> int:
    return (
        0
        if block.suspect
        else block.prose + sum(map(_non_suspect_prose_length, block.children))
    )


def _drop_link_lists(content_block: Block) -> Iterator[Block]:
    yield content_block
    for child in content_block.children:
        blocks = list(child.walk())
        prose_length = sum(b.prose for b in blocks)
        text_length = sum(len(b.text) for b in blocks)
        if (
            child.tag == "p"
            or child.tag in HEADING_TAGS
            or 4 * prose_length >= text_length
        ):
            yield from blocks


def _find_preceding_headline(page: Block, content_block: Block) -> list[Block]:
    blocks = list(page.walk())
    return [
        block for block in blocks[: blocks.index(content_block)] if block.tag == "h1"
    ][-1:]


def _trim_repeated_siblings(siblings: list[Block]) -> Iterator[Block]:
    label_counts = Counter(block.label for block in siblings)
    seen_counts = Counter()
    for block in siblings:
        seen_counts[block.label] += 1
        if (
            not KEPT_REPEATS
            < seen_counts[block.label]
            <= label_counts[block.label] - KEPT_REPEATS
        ):
            yield block
