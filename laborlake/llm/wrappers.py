"""Main-text extraction by wrapper induction: text shared by a host's pages is template, the rest is content.

Pages from the same host are aligned one at a time with a growing wrapper tree using simple tree matching
(Yang, 1991); unmatched nodes are inserted into the wrapper (Zhai and Liu, 2005). Each wrapper slot tracks
which of its texts are constant and how much variable text it holds on average. Ads, teasers and comments
also vary, so the article is taken to be the single region where the variable text is concentrated.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.llm.page_trees import PARAGRAPH_TAGS, TEXT, Node, parse_page
from laborlake.llm.urls import url_host
from laborlake.llm.words import decodable_text

# Each wrapper is induced from one to two times this many pages. Every _PAGE_CHARS of a page count as an extra page.
COHORT_PAGES = 32
# Minimum fraction and minimum number of a slot's distinct pages that must contain a text for it to be template.
CONSTANT_SHARE = 0.8
CONSTANT_PAGES = 2
# The minimum page count is higher inside an article, where authors also repeat themselves.
CONSTANT_PAGES_IN_ARTICLE = 5
MAX_SPLIT_HOSTS = 100_000

_PAGE_CHARS = 250_000
_MIN_SHARD_PAGES = 4 * COHORT_PAGES
# Child lists whose dynamic programming table would exceed this many cells are first split at optimal points.
_TABLE_CELLS = 1_024
_MENU_LINK_SHARE = 0.6
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "section", "story"})


class Slot:
    """A wrapper tree node, with text statistics from the page nodes aligned to it."""

    def __init__(self, label: str):
        self.label = label
        self.children: list[Slot] = []
        self.pages = 0
        self.texts: Counter[str] = Counter()
        self.varying_chars = 0

    def is_constant(self, text: str, min_pages: int) -> bool:
        return self.texts[text] >= max(min_pages, CONSTANT_SHARE * self.pages)


class _Siblings:
    """Sibling lists concatenated for vectorized matching, each preceded by a column for its empty prefix."""

    def __init__(self, sibling_lists: list[list[Node]]):
        nodes = [node for siblings in sibling_lists for node in (None, *siblings)]
        columns_by_label = defaultdict(list)
        for column, node in enumerate(nodes):
            if node:
                columns_by_label[node.label].append(column)
        widths = [1 + len(siblings) for siblings in sibling_lists]
        self.ends = np.cumsum(widths) - 1
        # Offset each list above any score of the previous one, so a single cumulative maximum covers all lists.
        self.floors = np.repeat(
            np.arange(len(sibling_lists), dtype=np.int64) << 32, widths
        )
        self.by_label = {}
        for label, columns in columns_by_label.items():
            label_nodes, by_text = [nodes[column] for column in columns], defaultdict(
                list
            )
            for index, node in enumerate(label_nodes):
                if node.blocks:
                    by_text[node.blocks[0]].append(index)
            by_text = {text: np.array(indices) for text, indices in by_text.items()}
            self.by_label[label] = (
                np.array(columns),
                by_text,
                _Siblings([node.children for node in label_nodes]),
            )

    def best_sizes(self, slots: list[Slot]) -> np.ndarray:
        """Return, per column, the maximum matching size between ``slots`` and the list prefix ending there."""
        best = self.floors.copy()
        for slot in slots:
            if slot.label in self.by_label:
                columns, by_text, children = self.by_label[slot.label]
                sizes = best[columns - 1] + 1
                for text in slot.texts.keys() & by_text.keys():
                    sizes[by_text[text]] += 1
                if slot.children:
                    sizes += children.best_sizes(slot.children)[children.ends]
                best[columns] = np.maximum(best[columns], sizes)
                np.maximum.accumulate(best, out=best)
        return best - self.floors


def _aligned_parts(
    slots: list[Slot], nodes: list[Node]
) -> Iterator[tuple[list[Slot], list[Node]]]:
    """Split both lists into short, ordered segments that preserve a maximum matching (Hirschberg, 1975)."""
    stack = [(slots, nodes)]
    while stack:
        slots, nodes = stack.pop()
        if len(slots) < 2 or len(slots) * len(nodes) <= _TABLE_CELLS:
            yield slots, nodes
            continue
        left_slots = slots[: len(slots) // 2]
        right_slots = slots[len(slots) // 2 :]
        prefix_sizes = _Siblings([nodes]).best_sizes(left_slots)
        total_sizes = (
            prefix_sizes + _Siblings([nodes[::-1]]).best_sizes(right_slots[::-1])[::-1]
        )
        # Break ties in favor of the split that best matches the earlier slots.
        split_index = np.argmax(
            np.where(total_sizes == total_sizes.max(), prefix_sizes, -1)
        )
        stack += [(right_slots, nodes[split_index:]), (left_slots, nodes[:split_index])]


def match_trees(slot: Slot, node: Node) -> tuple[int, list[tuple]]:
    """Find the maximum ordered top-down mapping of two roots with the same label (simple tree matching).

    Returns the size and the mapping, a list of ``(slot, node, child mapping)`` tuples. A text already
    recorded in the slot counts as one additional matched node.
    """
    size = 1 + (bool(node.blocks) and node.blocks[0] in slot.texts)
    mapping = []
    if not (slot.children and node.children):
        return size, mapping
    for slots, nodes in _aligned_parts(slot.children, node.children):
        row = [(0, [])] * (len(nodes) + 1)
        for child_slot in slots:
            prev_row, row = row, [(0, [])]
            for column, child_node in enumerate(nodes):
                cell = (
                    prev_row[column + 1]
                    if prev_row[column + 1][0] >= row[-1][0]
                    else row[-1]
                )
                if child_slot.label == child_node.label:
                    child_size, pairs = match_trees(child_slot, child_node)
                    if prev_row[column][0] + child_size > cell[0]:
                        cell = prev_row[column][0] + child_size, [
                            *prev_row[column][1],
                            (child_slot, child_node, pairs),
                        ]
                row.append(cell)
        size += row[-1][0]
        mapping += row[-1][1]
    return size, mapping


def _merge(slot: Slot, node: Node, mapping: list[tuple], votes: bool) -> None:
    """Assign each page node to a slot. An unmatched node gets a new slot, inserted after its left sibling's."""
    node.slot = slot
    if votes:
        slot.pages += 1
        slot.texts.update(set(node.blocks))
    matches = {
        child_node: (child_slot, pairs) for child_slot, child_node, pairs in mapping
    }
    existing_slots = iter(slot.children)
    merged_slots = []
    for child in node.children:
        child_slot, pairs = matches.get(child) or (Slot(child.label), [])
        if child in matches:
            merged_slots.extend(iter(existing_slots.__next__, child_slot))
        merged_slots.append(child_slot)
        _merge(child_slot, child, pairs, votes)
    slot.children = [*merged_slots, *existing_slots]


def _descendants(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def _contains_tag(node: Node, *tags: str) -> bool:
    return any(descendant.tag in tags for descendant in _descendants(node))


def _count_chars(node: Node) -> int:
    return sum(
        len(block) for descendant in _descendants(node) for block in descendant.blocks
    )


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether an element flagged as boilerplate wraps the article, e.g. a page-wide form or sidebar layout."""
    if _contains_tag(node, "h1"):
        return (
            _contains_tag(node, "main", "article")
            or 2 * _count_chars(node) > page_chars
        )
    is_layout = (
        node.tag in ("div", "form")
        and "comment" not in node.label
        and _contains_tag(node, "p")
    )
    return _contains_tag(node, "main") or (
        is_layout and 10 * _count_chars(node) > 9 * page_chars
    )


def _strip_boilerplate(node: Node, page_chars: int, in_article: bool = False) -> None:
    """Remove link lists and elements whose markup indicates boilerplate, keeping the article's own headings."""
    content_nodes = []
    for child in node.children:
        if child.is_furniture and not _wraps_article(child, page_chars):
            is_article_part = (
                in_article
                or child.tag in _HEADINGS
                or not _ARTICLE_WORDS.isdisjoint(child.label.split("."))
            )
            if is_article_part and "header" in child.label.split("."):
                content_nodes += [
                    descendant
                    for descendant in _descendants(child)
                    if descendant.tag in _HEADINGS
                ]
            continue
        is_prose = child.tag == "p" or child.tag in _HEADINGS
        if is_prose or child.link_chars <= _MENU_LINK_SHARE * sum(
            map(len, child.blocks)
        ):
            _strip_boilerplate(
                child, page_chars, in_article or child.tag in ("article", "main")
            )
            content_nodes.append(child)
    node.children = content_nodes


def _compute_content_weights(node: Node, weights: dict[Node, int]) -> int:
    """Store each subtree's count of variable, non-link characters in ``weights`` and add it to the slot's total."""
    varying_chars = sum(
        len(block)
        for block in node.blocks
        if not node.slot.is_constant(block, CONSTANT_PAGES)
    )
    weights[node] = max(0, varying_chars - node.link_chars) + sum(
        _compute_content_weights(child, weights) for child in node.children
    )
    node.slot.varying_chars += weights[node]
    return weights[node]


def _is_article_continuation(main: Node, sibling: Node) -> bool:
    """Return whether a sibling appears to continue the article: bare text, a similar section or a data table row."""
    if sibling.tag in PARAGRAPH_TAGS or sibling.tag == TEXT:
        return sibling.tag != "h1"
    is_section = (
        "." in main.label
        or main.tag == "section"
        or (main.tag == "tr" and not _contains_tag(main, "p", *_HEADINGS))
    )
    return sibling is not main and sibling.label == main.label and is_section


def _find_main_child(node: Node, weights: dict[Node, int]) -> Node | None:
    """Return the single child containing the article, or None. Node weights are smoothed with their slot's mean."""

    def weight(subtree: Node) -> float:
        return weights[subtree] + subtree.slot.varying_chars / max(
            1, subtree.slot.pages
        )

    def has_title(subtree: Node) -> bool:
        return any(
            descendant.tag == "h1" and weight(descendant)
            for descendant in _descendants(subtree)
        )

    total = sum(map(weight, node.children))
    regions = [
        child
        for child in node.children
        if child.tag not in PARAGRAPH_TAGS and child.tag != TEXT
    ]
    after_title = {
        second
        for first, second in pairwise(node.children)
        if first.tag == "h1" and has_title(first)
    }
    # The stronger the markup signal, the smaller the share of variable text a region needs.
    candidates = (
        [child for child in regions if _contains_tag(child, "main")]
        or [
            child
            for child in regions
            if weight(child) >= total / 10 and _contains_tag(child, "article")
        ]
        or [
            child
            for child in regions
            if weight(child) >= total / 4 and (has_title(child) or child in after_title)
        ]
        or [child for child in regions if weight(child) > total / 2]
    )
    if not candidates:
        return None
    main = max(candidates, key=weight)
    return (
        main
        if sum(
            weight(sibling)
            for sibling in node.children
            if _is_article_continuation(main, sibling)
        )
        <= total / 20
        else None
    )


def _extract_article_blocks(
    page: Node, weights: dict[Node, int]
) -> list[tuple[Slot, str]]:
    """Return the main region's blocks in document order. If it has no title, include any variable one outside it."""
    titled_articles = [
        node
        for node in _descendants(page)
        if node.tag == "article" and "h1" in (c.tag for c in node.children)
    ]
    region = titled_articles[0] if len(titled_articles) == 1 else page
    while region.tag != "article" and (child := _find_main_child(region, weights)):
        region = child
    region_nodes = set(_descendants(region))
    needs_title = not any(node.tag == "h1" for node in region_nodes)
    return [
        (node.slot, block)
        for node in _descendants(page)
        if node in region_nodes or (needs_title and node.tag == "h1" and weights[node])
        for block in node.blocks
    ]


def _is_template(slot: Slot, block: str) -> bool:
    is_prose = slot.label in PARAGRAPH_TAGS or len(slot.texts) > 1
    return slot.is_constant(
        block, CONSTANT_PAGES_IN_ARTICLE if is_prose else CONSTANT_PAGES
    )


def _template_blocks(articles: list[list[tuple[Slot, str]]]) -> set[tuple[Slot, str]]:
    """Return constant blocks shared by mostly unique articles. Text shared only by near-duplicates is content."""
    constant_blocks = {entry for entry in chain(*articles) if _is_template(*entry)}

    def is_mostly_unique(article: Iterable[tuple[Slot, str]]) -> bool:
        return (
            sum(
                -len(block) if (slot, block) in constant_blocks else len(block)
                for slot, block in article
            )
            >= 0
        )

    if not is_mostly_unique(chain(*articles)):
        return set()
    page_counts = Counter(
        entry
        for article in filter(is_mostly_unique, articles)
        for entry in constant_blocks.intersection(article)
    )
    return {
        entry
        for entry, page_count in page_counts.items()
        if page_count >= CONSTANT_PAGES
    }


def _extract_cohort(html_pages: list[str]) -> list[str]:
    """Induce one wrapper from the pages and apply it to each. Duplicates count once toward text frequencies."""
    wrapper, pages, seen = Slot("body"), [], set()
    for html in html_pages:
        pages.append(page := parse_page(html))
        _strip_boilerplate(page, _count_chars(page))
        blocks = tuple(block for node in _descendants(page) for block in node.blocks)
        _merge(wrapper, page, match_trees(wrapper, page)[1], blocks not in seen)
        seen.add(blocks)
    weights = {}
    for page in pages:
        _compute_content_weights(page, weights)
    articles = [_extract_article_blocks(page, weights) for page in pages]
    template = _template_blocks(articles)
    return [
        "\n\n".join(block for slot, block in article if (slot, block) not in template)
        for article in articles
    ]


def _split_into_cohorts(pages: Iterable[dict]) -> Iterator[list[dict]]:
    """Split a host's pages into cohorts of bounded size, merging any remainder into the last full cohort."""
    previous_cohort, current_cohort, size = [], [], 0
    for page in pages:
        current_cohort.append(page)
        size += 1 + len(page["html"]) // _PAGE_CHARS
        if size >= COHORT_PAGES:
            if previous_cohort:
                yield previous_cohort
            previous_cohort = current_cohort
            current_cohort = []
            size = 0
    yield previous_cohort + current_cohort


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
    pages = (
        page
        for batch in batches
        for offset in range(0, len(batch), 64)
        for page in batch.slice(offset, 64).to_pylist()
    )
    for _, shard_pages in groupby(pages, itemgetter("host", "shard")):
        for cohort in _split_into_cohorts(shard_pages):
            texts = _extract_cohort([page["html"] for page in cohort])
            yield pa.RecordBatch.from_pylist(
                [page | {"text": text} for page, text in zip(cohort, texts)], schema
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Text blocks are in document order, separated by blank lines. Pages are shuffled once, by host.
    Large hosts are salted with a hash of the page ID and URL, and a task processes one cohort at a time.
    Every page contributes to its cohort's wrapper, and cohorts are independent of input partitioning.

    Null or empty HTML yields empty text, and long HTML is not truncated. A page with no host, or the only
    page on its host, cannot be aligned and is extracted using its own markup and text. Duplicate rows each
    produce an output row and do not cause their article to be treated as template. Ties between regions of
    equal weight go to the first. Extra columns are ignored, and empty input yields an empty DataFrame.
    """
    page_hash = F.xxhash64("page_id", "url")
    host_key = F.when(
        url_host("url").isNotNull(), F.xxhash64(url_host("url"))
    ).otherwise(page_hash)
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        decodable_text("html").alias("html"),
        host_key.alias("host"),
    )
    # Fewer than MAX_SPLIT_HOSTS hosts can exceed this page count, which bounds the broadcast size.
    pages_per_shard = max(_MIN_SHARD_PAGES, pages.count() // MAX_SPLIT_HOSTS + 1)
    large_hosts = (
        pages.groupBy("host")
        .agg(F.ceil(F.count("*") / pages_per_shard).alias("shards"))
        .filter("shards > 1")
    )
    return (
        pages.join(F.broadcast(large_hosts), "host", "left")
        .select(
            "page_id",
            "url",
            "html",
            "host",
            F.pmod(page_hash, F.coalesce("shards", F.lit(1))).alias("shard"),
        )
        .repartition("host", "shard")
        .sortWithinPartitions("host", "shard", page_hash, "html")
        .mapInArrow(_extract_batches, "page_id long, url string, text string")
    )
