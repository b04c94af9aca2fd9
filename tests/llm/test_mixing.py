"""Tests for mixing sources according to target weights."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laborlake.llm import mixing
from laborlake.llm.queries import source_mix
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import TEXTS_SCHEMA, with_conflicting_columns

TEXTS_WITH_SOURCE_SCHEMA = {**TEXTS_SCHEMA, "source": "string"}
WEIGHTS_SCHEMA = {"source": "string", "weight": "double"}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=4),
    st.floats(0, 1),
    st.integers(0, 9),
)
def test_knapsack_finds_subset_sum_closest_to_budget(histogram, budget_share, seed):
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    budget = int(budget_share * (lengths @ counts))
    subset_sums = {
        int(lengths @ np.array(choice))
        for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed)
    assert np.all((selected_counts >= 0) & (selected_counts <= counts))
    assert lengths @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_budget_above_epoch_cap_is_redistributed(spark):
    # "B" would get 5/13 of 110 words but is capped at 6. "a" would then get 2/8 of 104 but is capped at 24.
    source_sizes = {"B": 2, "a": 8, "é": 70, None: 30}
    rows = [
        (doc_id, "word", source)
        for doc_id, source in enumerate(Counter(source_sizes).elements())
    ]
    docs = make_df(spark, rows, TEXTS_WITH_SOURCE_SCHEMA)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, (5, 2, 1)))
    expected = [
        ("B", 2, 6.0, 6),
        ("a", 8, 24.0, 24),
        ("é", 70, 80 / 6, 13),
        (None, 30, 400 / 6, 67),
    ]
    assert_same_rows(
        plan.groupBy("source", "source_size", "target").sum("taken"), expected
    )


def test_every_corpus_source_meets_its_target(spark, corpus_snapshot, corpus_rows):
    plan = source_mix(spark, corpus_snapshot).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in corpus_rows
    }
    targets = {row.source: row.target for row in plan}
    sampled_sizes = Counter()
    for row in plan:
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    assert all(
        abs(sampled_sizes[source] - target) <= 1 for source, target in targets.items()
    )


def test_sampling_skewed_data_depends_on_seed_not_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * (5 if doc_id % 3 else rng.randint(1, 9)), "a")
        for doc_id in range(6_000)
    ]
    docs = make_df(spark, rows, TEXTS_WITH_SOURCE_SCHEMA)
    weights = make_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    baseline = collect_rows(mixing.plan_mix(docs, weights, budget_share=0.4))
    assert sum(row[4] for row in baseline) == round(baseline[0][3])
    assert_same_rows(
        mixing.plan_mix(docs.repartition(5), weights, budget_share=0.4), baseline
    )
    assert sorted(
        collect_rows(mixing.plan_mix(docs, weights, budget_share=0.4, seed=1))
    ) != sorted(baseline)


def test_rows_with_null_ids_are_sampled_individually(spark):
    docs = make_df(
        spark, [(None, f"text {i}", "a") for i in range(100)], TEXTS_WITH_SOURCE_SCHEMA
    )
    assert (
        mixing.mix_sources(
            docs, make_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA), budget_share=0.3
        ).count()
        == 30
    )


def test_handles_edge_case_rows(spark, without_broadcasts):
    rows = [
        (1, "w " * 300_000, "a"),
        (2, None, "a"),
        (3, "", "empty"),
        (4, "x", "unweighted"),
        (5, "x", "negative"),
    ]
    rows += [(None, "x", None), (6, "x", None), (6, "x", None)]
    docs = with_conflicting_columns(make_df(spark, rows, TEXTS_WITH_SOURCE_SCHEMA))
    weights = [
        ("a", 1.0),
        ("a", None),
        ("empty", 1.0),
        (None, 1.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    mixed_docs = mixing.mix_sources(
        docs, make_df(spark, weights, WEIGHTS_SCHEMA), max_epochs=2
    )
    assert mixed_docs.columns == [*docs.columns, "epoch"]
    expected = [(1, 0), (None, 0), (None, 1), (6, 0), (6, 0), (6, 1), (6, 1)]
    assert_same_rows(
        mixed_docs.select("doc_id", "epoch", "size"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], TEXTS_WITH_SOURCE_SCHEMA)
    assert mixing.mix_sources(docs, mixing.cyclic_weights(docs, (1,))).isEmpty()
