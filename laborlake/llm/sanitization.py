"""Mask personal data, along with any terms in the same document that could re-identify it.

Every detected identifier is a protected entity. Its information content is -log p(entity), and a term's
disclosure risk is its pointwise mutual information with the entity. Both are estimated from document
frequencies over the whole corpus. A term that discloses too large a share is replaced by its most specific
safe generalization, or redacted if there is none (Sánchez and Batet, "C-sanitized", 2016).
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.llm.bloom import BloomFilter, build_bloom_filter
from laborlake.llm.identifiers import PREFILTER_PATTERN, Span, find_identifiers
from laborlake.llm.words import (
    as_list,
    distinct,
    hash_strings,
    map_texts,
    split_words,
    make_text_udf,
    decodable_text,
)
from laborlake.scaling.reuse import materialize, materialize_lookup

REDACTION_PLACEHOLDER = "[REDACTED]"

_MAX_BUFFERED_TERMS = 500_000


class Policy(NamedTuple):
    """Settings that determine which terms are too revealing and how they are replaced.

    ``max_disclosure``: a term is replaced if it discloses at least this fraction of an entity's information content.
    ``min_texts``: minimum number of distinct texts in which term and entity co-occur; exact duplicates count once.
    ``broader``: maps lowercase terms to more general ones, such as a town to its region. Numbers get digits masked.
    ``names``: entities to protect in addition to the identifiers, matched case-insensitively as whole words.
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    broader: Mapping[str, str] = {}
    names: Sequence[str] = ()


_TERM = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)


def _generalization_chain(term: str, broader: Mapping[str, str]) -> list[str]:
    """Return a lowercase term followed by its generalizations, from most to least specific."""
    chain = [term]
    if term.isdecimal() and term not in broader:
        return chain + [
            term[:prefix_len].ljust(len(term), "x")
            for prefix_len in (3, 1)
            if prefix_len < len(term)
        ]
    while (parent := broader.get(chain[-1].lower())) and parent not in chain:
        chain.append(parent)
    return chain


def _normalize_term(term: str) -> str:
    return "_".join(term.lower().split())


def _hash_terms(terms: Sequence[str]) -> list[int]:
    return hash_strings(map(_normalize_term, terms)).view(np.int64).tolist()


def _detect_entities(
    policy: Policy, texts: pa.Array
) -> Iterator[tuple[str, list[Span]]]:
    name_regex = (
        regex.compile(r"(?i)(?<!\w)\L<names>(?!\w)", names=policy.names)
        if policy.names
        else None
    )
    for text in texts.to_pylist():
        name_spans = (
            [
                Span("name", *match.span(), "[NAME]")
                for match in name_regex.finditer(text)
            ]
            if name_regex
            else []
        )
        yield text, find_identifiers(text) + name_spans


def _find_terms_outside_spans(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    span_mask = bytearray(len(text))
    for _, start, end, _ in spans:
        span_mask[start:end] = b"\1" * (end - start)
    return [
        match.span()
        for match in _TERM.finditer(text)
        if span_mask.find(1, *match.span()) < 0
    ]


def _hash_entities(policy: Policy, texts: pa.Array) -> list[list[int]]:
    """Return the distinct entity hashes of each text."""

    def make_entity_key(kind: str, value: str) -> str:
        return f"{kind}:{''.join(filter(str.isdigit, value)) if kind in ('card', 'phone') else value}"

    return [
        (
            sorted(
                set(
                    _hash_terms(
                        [
                            make_entity_key(kind, text[start:end])
                            for kind, start, end, _ in spans
                        ]
                    )
                )
            )
            if spans
            else []
        )
        for text, spans in _detect_entities(policy, texts)
    ]


def _extract_term_hashes(
    broader: Mapping[str, str], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes of all terms and generalizations, plus each occurrence's hash index and text index."""

    def expand_terms(word: str) -> Sequence[str]:
        return [
            _normalize_term(variant)
            for term in _TERM.findall(word)
            for variant in _generalization_chain(term.lower(), broader)
        ]

    words = split_words(texts).refine(expand_terms, broader)
    hashes, codes = np.unique(
        hash_strings(map(str.lower, as_list(words.vocabulary))), return_inverse=True
    )
    return hashes, codes[words.codes], words.text_numbers()


def _list_terms(
    broader: Mapping[str, str], wanted: BloomFilter, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """List the distinct term hashes of each text in the batch that passes the ``wanted`` Bloom filter."""
    batch = batch.take(wanted.admits(batch["text_hash"].to_numpy().view(np.uint64)))
    hashes, codes, text_indices = _extract_term_hashes(broader, batch["text"])
    text_indices, codes = np.divmod(
        distinct(text_indices * len(hashes) + codes), len(hashes)
    )
    terms = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(batch) + 1)),
        hashes[codes].view(np.int64),
    )
    return pa.record_batch({"text_hash": batch["text_hash"], "terms": terms})


def _count_documents(
    broader: Mapping[str, str], wanted: BloomFilter, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Count the texts in the batch that contain each ``wanted`` term, directly or through a more specific term."""
    hashes, codes, text_indices = _extract_term_hashes(broader, batch["text"])
    is_candidate = np.isin(codes, wanted.admits(hashes), kind="table")
    term_text_keys = distinct(
        codes[is_candidate] * len(batch) + text_indices[is_candidate]
    )
    codes, doc_counts = np.unique(term_text_keys // len(batch), return_counts=True)
    return pa.record_batch(
        {"term": hashes[codes].view(np.int64), "documents": doc_counts}
    )


def _combine_term_counts(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts by term, flushing whenever the buffer exceeds ``_MAX_BUFFERED_TERMS`` terms."""
    buffer = []
    for batch in counts:
        by_term = pa.Table.from_batches([*buffer, batch]).group_by(
            "term", use_threads=False
        )
        sums = by_term.aggregate([("documents", "sum")])
        buffer = pa.table(
            {"term": sums["term"], "documents": sums["documents_sum"]}
        ).to_batches()
        if len(sums) > _MAX_BUFFERED_TERMS:
            yield from buffer
            buffer = []
    yield from buffer


def _supported_mentions(texts: DataFrame, policy: Policy, temp_dir: str) -> DataFrame:
    """Return the (``text_hash``, ``entity``) pairs whose entity meets the minimum support.

    ``copies`` is the number of rows with that text, and ``with_entity`` is the entity's document frequency.
    Entities that occur in exactly the same texts are revealed by the same terms, so only the one with the
    smallest hash is kept.
    """
    entities_udf = make_text_udf(partial(_hash_entities, policy), pa.list_(pa.int64()))
    candidate_texts = (
        texts if policy.names else texts.filter(F.col("text").rlike(PREFILTER_PATTERN))
    )
    detected = candidate_texts.select(
        "text_hash", F.explode(entities_udf("text")).alias("entity")
    )
    mentions = materialize(
        detected.groupBy("text_hash", "entity").agg(F.count("*").alias("copies")),
        f"{temp_dir}/mentions",
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            F.bit_xor("text_hash").alias("digest"),
        )
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("digest", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("digest")
    )
    return materialize_lookup(
        mentions.join(materialize_lookup(entities, f"{temp_dir}/entities"), "entity"),
        f"{temp_dir}/supported",
    )


def _supported_terms(
    texts: DataFrame, mentions: DataFrame, policy: Policy, temp_dir: str
) -> DataFrame:
    """Return the (``text_hash``, ``term``) pairs whose term meets the minimum support among the texts in ``mentions``.

    ``with_term`` is the term's document frequency over the whole corpus.
    """
    list_terms = partial(
        _list_terms, dict(policy.broader), build_bloom_filter(mentions, "text_hash")
    )
    term_lists = materialize(
        map_texts(texts, list_terms, "text_hash long, terms array<long>"),
        f"{temp_dir}/listed",
    )
    text_terms = term_lists.distinct().select(
        "text_hash", F.explode("terms").alias("term")
    )
    frequent_terms = (
        text_terms.groupBy("term").count().filter(F.col("count") >= policy.min_texts)
    )
    frequent_terms = build_bloom_filter(
        materialize(frequent_terms, f"{temp_dir}/wanted"), "term"
    )
    count_documents = partial(_count_documents, dict(policy.broader), frequent_terms)
    doc_counts = map_texts(
        texts.select("text"),
        count_documents,
        "term long, documents long",
        _combine_term_counts,
    )
    doc_counts = materialize_lookup(
        doc_counts.groupBy("term").agg(F.sum("documents").alias("with_term")),
        f"{temp_dir}/terms",
    )
    return text_terms.join(doc_counts, "term")


def _find_revealing_terms(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return the hashed ``terms`` anywhere in a text that reveal one of its entities, keyed by ``text_hash``.

    Texts without revealing terms are omitted.
    """
    information_content = F.log2(texts.count() / F.col("with_entity"))

    def is_revealing(cooccurrence_count: Column) -> Column:
        mutual_information = information_content + F.log2(
            cooccurrence_count / F.col("with_term")
        )
        return (
            F.try_divide(mutual_information, information_content)
            >= policy.max_disclosure
        )

    with storage.temporary_folder(texts.sparkSession) as temp_dir:
        mentions = _supported_mentions(texts, policy, temp_dir)
        pairs = _supported_terms(texts, mentions, policy, temp_dir).join(
            mentions, "text_hash"
        )
        # The smaller document frequency bounds co-occurrence, so this only prunes pairs that cannot reach the threshold.
        pairs = pairs.filter(is_revealing(F.least("with_entity", "with_term")))
        revealing_pairs = (
            pairs.groupBy("entity", "term", "with_entity", "with_term")
            .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
            .filter(
                (F.col("texts") >= policy.min_texts) & is_revealing(F.col("with_both"))
            )
            .select("entity", "term")
        )
        matched_pairs = pairs.join(
            materialize_lookup(revealing_pairs, f"{temp_dir}/revealing"),
            ["entity", "term"],
        )
        terms_by_text = matched_pairs.groupBy("text_hash").agg(
            F.collect_set("term").alias("terms")
        )
        return materialize_lookup(terms_by_text, array_bytes=8 * F.size("terms"))


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask the spans in ``text``. Overlapping spans are merged and use the replacement of the first, then longest."""
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _generalize_terms(
    policy: Policy, text: str, spans: list[Span], revealing_hashes: set[int]
) -> Iterator[Span]:
    """Yield a span for each occurrence of a revealing term, generalized one level above the highest revealing one."""
    for start, end in _find_terms_outside_spans(text, spans):
        chain = _generalization_chain(text[start:end].lower(), policy.broader)
        if revealing_levels := [
            level
            for level, term_hash in enumerate(_hash_terms(chain))
            if term_hash in revealing_hashes
        ]:
            yield Span(
                "term",
                start,
                end,
                [*chain, REDACTION_PLACEHOLDER][revealing_levels[-1] + 1],
            )


def _sanitize_texts(policy: Policy, texts: pa.Array, terms: pa.Array) -> list[tuple]:
    results = []
    for (text, spans), revealing_hashes in zip(
        _detect_entities(policy, texts), terms.to_pylist()
    ):
        if revealing_hashes:
            spans = [
                *spans,
                *_generalize_terms(policy, text, spans, set(revealing_hashes)),
            ]
        results.append((_mask_spans(text, spans), list(map(tuple, spans))))
    return results


def _with_sanitization_result(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return each input row as a ``doc`` struct alongside its sanitization ``result``."""
    join_key = F.xxhash64("text").alias("text_hash")
    revealing_terms = _find_revealing_terms(
        docs.select(join_key, decodable_text().alias("text")), policy
    )
    sanitize_udf = make_text_udf(
        partial(_sanitize_texts, policy),
        pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}),
    )
    docs_with_terms = docs.select(F.struct("*").alias("doc"), join_key).join(
        revealing_terms, "text_hash", "left"
    )
    return docs_with_terms.select(
        "doc", sanitize_udf(decodable_text("doc.text"), "terms").alias("result")
    )


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return ``doc_id``, the sanitized ``text`` and the replaced ``spans`` per row of ``docs`` (``doc_id``, ``text``).

    Span offsets refer to the original text. Identifiers come first, ordered by kind and start, followed by
    protected names and then revealing terms. A term is replaced throughout every document that mentions an
    entity it reveals. Documents without personal data are left unchanged.

    Null text is treated as empty, and long texts are scanned in full. Duplicate rows are each counted and
    get the same result, as do rows with a null id. The disclosure threshold is inclusive. An entity that
    occurs in every document carries no information, so no term reveals it. Other columns are ignored, and
    empty input produces empty output.
    """
    return _with_sanitization_result(docs.select("doc_id", "text"), policy).select(
        "doc.doc_id", "result.*"
    )


def sanitize(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Sanitize ``text`` as in :func:`find_personal_data`, preserving all rows, columns and null texts of ``docs``."""
    sanitized_text = F.when(F.col("doc.text").isNotNull(), F.col("result.text"))
    return (
        _with_sanitization_result(docs, policy)
        .select(F.col("doc").withField("text", sanitized_text).alias("doc"))
        .select("doc.*")
    )
