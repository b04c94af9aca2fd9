"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from laborlake.equivalent_sql import load_statement
from laborlake.llm import jaccard
from laborlake.llm.queries import near_copy_groups
from laborlake.llm.words import WORD
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def _get_shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(WORD, (text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def _cluster_brute_force(
    texts: list, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets, cluster_ids = [
        _get_shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and left
            and len(left & right) >= threshold * len(left | right)
        ):
            merged_ids = cluster_ids[a], cluster_ids[b]
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def _apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], ["of"], [generate_text(rng, 1)]]
        )
    return " ".join(words)


def _generate_near_duplicate_texts() -> list:
    """Generate chains of successive edits, variants of an omitted original, and texts dominated by a shared passage."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two  WORDS",
        "two words more",
        "É",
        "é",
    ]
    for length in (30, 80, 200, 1_500):
        variants = [generate_text(rng, length)]
        for _ in range(25):
            variants.append(
                _apply_random_edits(
                    rng, rng.choice(variants[-3:]), rng.randint(0, 1 + length // 45)
                )
            )
        texts += variants
    original = generate_text(rng, 150)
    shared_passage = generate_text(rng, 60)
    texts += [_apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 12), 'a b')} {shared_passage}"
        for _ in range(60)
    ]
    texts += [generate_text(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    return texts


def test_query_matches_equivalent_sql(spark, corpus_snapshot, corpus_db):
    assert_matches_sql(
        near_copy_groups(spark, corpus_snapshot),
        corpus_db,
        load_statement("near_copy_groups"),
    )


def test_clusters_and_all_links_match_brute_force(spark):
    texts = _generate_near_duplicate_texts()
    members, links = jaccard.jaccard_join(
        make_documents_df(spark, texts), 3, 0.9, all_links=True
    )
    assert_same_rows(
        members.select(members.columns[:3]),
        _cluster_brute_force(texts, 3, Fraction(9, 10)),
    )
    min_id_by_shingles = {
        frozenset(_get_shingles(text, 3)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = [
        (max(a, b), min(a, b), len(left & right), len(left & right) / len(left | right))
        for (left, a), (right, b) in combinations(min_id_by_shingles.items(), 2)
        if 10 * len(left & right) >= 9 * len(left | right)
    ]
    assert_same_rows(links, expected)


def test_clusters_are_exact_with_small_tiles_few_candidates_and_shuffle_joins(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)
    monkeypatch.setattr(jaccard, "_FIRST_PARTNERS", 2)
    texts = _generate_near_duplicate_texts()
    members = jaccard.jaccard_join(make_documents_df(spark, texts), fragments=3).members
    assert_same_rows(
        members.select(members.columns[:3]),
        _cluster_brute_force(texts, 5, Fraction(4, 5)),
    )


def test_large_cluster_verifies_one_pair_per_member_and_threshold_is_inclusive(
    spark, monkeypatch
):
    pair_counts = []
    sum_partial_overlaps = jaccard._sum_partial_overlaps

    def spy_sum_partial_overlaps(pairs, *args):
        pair_counts.append(pairs.count())
        return sum_partial_overlaps(pairs, *args)

    monkeypatch.setattr(jaccard, "_sum_partial_overlaps", spy_sum_partial_overlaps)
    rng = random.Random(2)
    original = generate_text(rng, 100)
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    texts += [f"{original} {i}" for i in range(2_000)]
    members = jaccard.jaccard_join(make_documents_df(spark, texts), 1, 0.9).members
    assert_same_rows(
        members.groupBy("component_id").count(), [(0, 2), (2, 1), (3, 1), (4, 2_000)]
    )
    assert sum(pair_counts) == 2_000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 200_000)
    short_text = generate_text(rng, 20)
    expected = [
        (1, long_text),
        (3, short_text),
        (5, None),
        (6, None),
        (7, ""),
        (None, short_text),
        (None, short_text),
        (8, "x"),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                *expected,
                (2, f"{long_text} more"),
                (3, short_text),
                (4, short_text.upper()),
            ],
            TEXTS_SCHEMA,
        )
    )
    result = jaccard.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text", "component_id"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert jaccard.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(make_documents_df(spark, []), threshold=0)
