"""Detect benchmark contamination in documents, including items with altered numbers, names or units.

Documents and benchmark items are tokenized in three match modes: literal, word-level masking (each number,
name or unit becomes a typed placeholder, or slot), and run-level masking (consecutive slots of one type, such
as "twenty five" or "Anna Berg", collapse into one). Sliding windows from each mode are hash-joined, and
matches with the same offset are merged into a passage. A passage counts only if its slots are consistent:
wherever the item repeats a value, the document must repeat one too. Slot-dense windows (mostly slots) match
too many texts to anchor a passage, but can extend a passage they align with.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm.bloom import BloomFilter, build_bloom_filter
from laborlake.llm.words import (
    as_list,
    hash_strings,
    hash_windows,
    map_texts,
    lengths_to_offsets,
    split_words,
    decodable_text,
)
from laborlake.scaling.reuse import materialize, materialize_lookup

# English numerals, and words that are capitalized at the start of a sentence without being names.
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    """.split())
SENTENCE_OPENERS = frozenset("""
    a after an and as at before but by each every find for from given how i if in it of on so that the then
    there these they this to we what when where which while who why with you
    """.split())

# Units of length, mass, volume, time, speed, temperature and money. A plural s is ignored.
UNITS = frozenset("""
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches ft foot feet yard mile
    mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter litre cup pint quart gallon
    ms s sec second min minute h hr hour day week month year mph kph degree
    percent cent dollar euro yen
    """.split())
UNIT_SIGNS = "%°$€£¥"

# Shorter items are indistinguishable from ordinary text.
MIN_ITEM_WORDS = 5

_LITERAL, _NUMBER, _NAME, _UNIT, _UNIT_WORD = range(5)
_TOKEN = regex.compile(
    r"\d+(?:[.,]\d+)*|[$€£¥](?=\d)|(?<=\d)[%°$€£¥]|[\p{Han}\p{Hiragana}]|(?:(?![\p{Han}\p{Hiragana}])[\p{L}\p{M}])+"
)
_WINDOW_SCHEMA = "id long, text_hash long, n_words long, place long, window long, width int, slots array<long>, bounds array<int>"

# The low bits of a window hash encode its match mode. Run-level masking alone is not enough, because it also
# merges a name with an adjacent capitalized word.
_AS_WRITTEN, _BY_WORDS, _BY_RUNS = range(3)
_MATCH_MODE_MASK = 3

_PASSAGE_KEY = (
    "doc_id",
    "text_hash",
    "item_id",
    "item_hash",
    "item_words",
    "shift",
    "reading",
)


class _TokenizedTexts(NamedTuple):
    """A batch of texts as hashed tokens in the match mode given by ``number``.

    Text ``i`` starts at token ``offsets[i]``, and token ``j`` at word ``bounds[j]``. For each token, ``texts``
    holds the index of its text, and ``slots`` the hash of its masked value (0 if it is not masked).
    """

    number: int
    offsets: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    tokens: np.ndarray
    slots: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        return hash_windows(self.tokens, width) & ~np.uint64(
            _MATCH_MODE_MASK
        ) | np.uint64(self.number)


def _classify_tokens(tokens: pa.Array, casefolded: pa.Array) -> np.ndarray:
    def is_in(words: Collection[str]) -> pa.Array:
        return pc.is_in(casefolded, pa.array(list(words), casefolded.type))

    first_chars = pc.utf8_slice_codeunits(tokens, 0, 1)
    type_masks = {
        _NUMBER: pc.or_(pc.utf8_is_decimal(first_chars), is_in(NUMBER_WORDS)),
        _UNIT: is_in(UNIT_SIGNS),
        _NAME: pc.and_not(pc.utf8_is_title(tokens), is_in(SENTENCE_OPENERS)),
        _UNIT_WORD: is_in(UNITS | {f"{unit}s" for unit in UNITS}),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()],
        list(type_masks),
        _LITERAL,
    )


def _read(texts: pa.Array) -> tuple[_TokenizedTexts, _TokenizedTexts, _TokenizedTexts]:
    words = split_words(texts).refine(_TOKEN.findall)
    casefolded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    kinds = _classify_tokens(words.vocabulary, casefolded).astype(np.int8)[words.codes]
    text_idx = words.text_numbers()
    has_previous = np.diff(text_idx, prepend=-1) == 0
    follows_number = has_previous & (np.roll(kinds, 1) == _NUMBER)
    kinds = np.where(
        kinds == _UNIT_WORD, np.where(follows_number, _UNIT, _LITERAL), kinds
    )
    word_hashes = hash_strings(as_list(casefolded))[words.codes]
    is_slot = kinds != _LITERAL
    placeholders = hash_strings(["", "<number>", "<name>", "<unit>"])
    masked = np.where(is_slot, placeholders[kinds], word_hashes)
    slots = word_hashes * is_slot
    word_bounds = np.arange(len(kinds) + 1)
    runs = np.flatnonzero(~(is_slot & has_previous & (np.roll(kinds, 1) == kinds)))
    run_offsets = np.searchsorted(runs, words.offsets)
    run_bounds = np.append(runs, len(kinds))
    return (
        _TokenizedTexts(
            _AS_WRITTEN,
            words.offsets,
            word_bounds,
            text_idx,
            word_hashes,
            np.zeros_like(slots),
        ),
        _TokenizedTexts(_BY_WORDS, words.offsets, word_bounds, text_idx, masked, slots),
        _TokenizedTexts(
            _BY_RUNS,
            run_offsets,
            run_bounds,
            text_idx[runs],
            masked[runs],
            np.add.reduceat(slots, runs),
        ),
    )


def _window_rows(
    batch: pa.RecordBatch,
    tokenized: _TokenizedTexts,
    width: int,
    windows: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build rows for the ``windows`` at ``starts``, skipping any that cross a text boundary."""

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    starts = starts[tokenized.texts[starts] == tokenized.texts[starts + width - 1]]
    text_idx = tokenized.texts[starts]
    token_idx = starts[:, None] + np.arange(width + 1)
    word_offsets = tokenized.bounds[tokenized.offsets]
    return pa.record_batch(
        {
            "id": batch["id"].take(text_idx),
            "text_hash": batch["text_hash"].take(text_idx),
            "n_words": np.diff(word_offsets)[text_idx],
            "place": starts - tokenized.offsets[text_idx],
            "window": windows[starts].view(np.int64),
            "width": np.full(len(starts), width, np.int32),
            "slots": to_list_array(tokenized.slots[token_idx[:, :-1]].view(np.int64)),
            "bounds": to_list_array(
                (tokenized.bounds[token_idx] - word_offsets[text_idx, None]).astype(
                    np.int32
                )
            ),
        }
    )


def _is_informative(
    n_slots: np.ndarray | Column, width: int | Column
) -> np.ndarray | Column:
    """Return whether at least half of a window's tokens are unmasked. Always true for literal windows."""
    return 2 * n_slots <= width


def _item_windows(window_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return all item windows in each match mode. An item shorter than ``window_words`` is a single window."""
    parts = []
    for tokenized in _read(batch["text"]):
        widths = np.minimum(np.diff(tokenized.offsets), window_words)[tokenized.texts]
        for width in range(MIN_ITEM_WORDS, window_words + 1):
            windows = tokenized.windows(width)
            starts = np.flatnonzero(widths[: len(windows)] == width)
            parts.append(_window_rows(batch, tokenized, width, windows, starts))
    return pa.concat_batches(parts)


def _document_windows(
    shapes: list[tuple[int, int]], known: BloomFilter, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the document windows that pass the Bloom filter, for each (match mode, width) in ``shapes``.

    Texts with no informative candidate window are skipped, since their slot-dense windows have no passage to extend.
    """
    tokenized_by_mode = _read(batch["text"])
    parts = []
    for mode, width in shapes:
        tokenized = tokenized_by_mode[mode]
        windows = tokenized.windows(width)
        slots_before = lengths_to_offsets(tokenized.slots != 0)
        starts = known.admits(windows)
        informative = _is_informative(
            slots_before[starts + width] - slots_before[starts], width
        )
        text_idx = tokenized.texts[starts]
        parts.append(
            _window_rows(
                batch,
                tokenized,
                width,
                windows,
                starts[np.isin(text_idx, text_idx[informative])],
            )
        )
    return pa.concat_batches(parts)


def _match_mode(window_column: str = "window") -> Column:
    return F.col(window_column).bitwiseAND(_MATCH_MODE_MASK).alias("reading")


def _prepare_texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        decodable_text().alias("text"),
    )


def _as_passages(matches: DataFrame) -> DataFrame:
    """Convert each matched pair of ``doc`` and ``item`` windows to a single-window passage."""
    slot_pairs = F.expr(
        "filter(zip_with(item.slots, doc.slots, (was, now) -> struct(was, now)), s -> s.was != 0)"
    )
    return matches.select(
        F.col("doc.id").alias("doc_id"),
        "doc.text_hash",
        F.col("item.id").alias("item_id"),
        F.col("item.text_hash").alias("item_hash"),
        F.col("item.n_words").alias("item_words"),
        (F.col("doc.place") - F.col("item.place")).alias("shift"),
        _match_mode("doc.window"),
        F.slice("item.bounds", 1, "doc.width").alias("places"),
        slot_pairs.alias("slots"),
        F.array_min("doc.bounds").cast("long").alias("first_word"),
        (F.array_max("doc.bounds") - 1).cast("long").alias("last_word"),
    )


def _merge_consistent(passages: DataFrame) -> DataFrame:
    """Merge passages with the same document-to-item offset, keeping results whose slots are consistent.

    The size of a merged passage is bounded by the length of its item.
    """
    merged = passages.groupBy(*_PASSAGE_KEY).agg(
        *(
            F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
            for name in ("places", "slots")
        ),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )
    return merged.filter("size(array_distinct(slots.was)) = size(slots)")


def _consistent_passages(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return anchor passages from informative windows, plus their consistent extensions by aligned slot-dense windows.

    Slot-dense windows are joined only at an anchor's offset, which avoids a join explosion on numeric tables.
    """
    informative = _is_informative(
        F.size(F.filter("slots", lambda slot: slot != 0)), F.col("width")
    )
    matches = (
        doc_windows.filter(informative)
        .alias("doc")
        .join(item_windows.filter(informative).alias("item"), ["window", "width"])
    )
    anchors = materialize(_merge_consistent(_as_passages(matches)))
    same_item = F.expr(
        "item.id <=> anchor.item_id AND item.text_hash = anchor.item_hash"
    )
    is_aligned = F.expr(
        "doc.id <=> anchor.doc_id AND doc.text_hash = anchor.text_hash AND doc.place = item.place + anchor.shift"
        " AND doc.window = item.window AND doc.width = item.width"
    )
    dense_matches = (
        anchors.alias("anchor")
        .join(
            item_windows.filter(~informative).alias("item"),
            same_item & (_match_mode("item.window") == F.col("anchor.reading")),
        )
        .join(doc_windows.filter(~informative).alias("doc"), is_aligned)
    )
    return anchors.unionByName(
        _merge_consistent(anchors.unionByName(_as_passages(dense_matches)))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and leaked ``benchmark`` item (``item_id``, ``text``).

    An item is leaked if at least ``min_words`` of its words, or a ``min_coverage`` fraction of them, match in
    consistent passages of at least ``window_words``. Literal matching ignores case and punctuation. Returns
    ``doc_id``, ``text_hash``, ``item_id``, ``matched_words``, ``coverage``, ``first_word`` and ``last_word``
    (zero-based positions in the document), and ``changed_slots``, the number of distinct values replaced in
    the longest passage.

    Null or empty texts and items shorter than ``MIN_ITEM_WORDS`` words never match. Long texts are not
    truncated. Duplicate rows produce one result, and identical items are reported under their minimum id.
    Null ids are preserved and other columns are ignored. If either input is empty, so is the result.
    A Bloom filter of bounded size prunes windows within the tasks that scan the documents.
    """
    if window_words < MIN_ITEM_WORDS:
        raise ValueError(f"a window needs at least {MIN_ITEM_WORDS} words")
    items = _prepare_texts(
        benchmark.groupBy("text").agg(F.min("item_id").alias("item_id")), "item_id"
    )
    item_windows = map_texts(
        items, partial(_item_windows, window_words), _WINDOW_SCHEMA
    )
    item_windows = materialize_lookup(
        item_windows, array_bytes=8 * F.size("slots") + 4 * F.size("bounds")
    )
    shapes = [
        tuple(shape)
        for shape in item_windows.select(_match_mode(), "width").distinct().collect()
    ]
    probe = partial(
        _document_windows,
        shapes or [(_AS_WRITTEN, window_words)],
        build_bloom_filter(item_windows, "window"),
    )
    n_changed = F.expr("bigint(size(filter(slots, s -> s.was != s.now)))").alias(
        "changed"
    )
    longest_passage = F.max(
        F.struct(F.size("places"), F.col("reading") != _BY_RUNS, n_changed)
    )
    return (
        _consistent_passages(
            materialize(
                map_texts(_prepare_texts(docs, "doc_id"), probe, _WINDOW_SCHEMA)
            ),
            item_windows,
        )
        .groupBy("doc_id", "text_hash", "item_id", "item_hash", "item_words")
        .agg(
            F.expr("bigint(size(array_distinct(flatten(collect_set(places)))))").alias(
                "matched_words"
            ),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            longest_passage["changed"].alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
        .filter(
            (F.col("matched_words") >= min_words) | (F.col("coverage") >= min_coverage)
        )
        .drop("item_hash", "item_words")
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and its number of leaked items (``n_items``).

    ``item_id``, ``matched_words``, ``coverage`` and ``changed_slots`` describe the longest leak, with ties
    broken by the lowest item id. They are null for clean documents.
    """
    details = F.struct("item_id", "matched_words", "coverage", "changed_slots")
    leak_summary = leaks.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.count("*").alias("n_items"),
        F.min_by(details, F.struct(-F.col("matched_words"), "item_id")).alias(
            "longest"
        ),
    )
    keyed_docs = docs.select(
        "doc_id",
        F.struct(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
    )
    return keyed_docs.join(leak_summary, "key", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "longest.*",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents listed in ``leaks`` (from :func:`find_leaks`), preserving all columns."""
    leak_keys = materialize_lookup(leaks.select("doc_id", "text_hash").distinct())
    join_condition = docs["doc_id"].eqNullSafe(leak_keys["doc_id"]) & (
        F.xxhash64(docs["text"]) == leak_keys["text_hash"]
    )
    return docs.join(leak_keys, join_condition, "left_anti")
