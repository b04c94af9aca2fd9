"""Tests that compare skew-resistant operators with naive reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlake.operators.county_years import (
    build_county_series,
    deduplicate_by_county_year,
)
from laborlake.scaling import near_names, neighbors, ranking, reuse, skew
from laborlake.scaling.components import find_component_roots
from laborlake.scaling.near_names import join_within_two_edits
from tests.brute_force import edit_distance
from tests.builders import make_df
from tests.comparing import assert_same_rows, plan_of, collect_rows


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="module")
def skewed(shuffling):
    """Return a DataFrame where a third of the rows are identical and another third have a null key."""
    key = F.expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id DIV 9) END"
    )
    return shuffling.range(0, 45_000, 1, 16).select(
        key.alias("key"), F.expr("if(id % 3 = 0, 0, id)").alias("value")
    )


def _get_largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_only_hot_keys(skewed):
    is_hot = skew.find_hot_keys(skewed, ["key"])
    assert {
        row.key for row in skewed.filter(is_hot).select("key").distinct().collect()
    } == {"hot", None}
    assert skew.find_hot_keys(skewed.filter(~is_hot), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling, skewed, how):
    lookup_df = make_df(
        shuffling,
        [("hot", 1), ("7", 2), (None, 3), ("absent", 4)],
        {"key": "string", "extra": "int"},
    )
    assert_same_rows(
        skew.salted_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_keys_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert _get_largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert _get_largest_task_share(skew.salted_join(skewed, lookup_df, ["key"])) < 0.25


def test_marks_exactly_one_row_per_key(skewed):
    marked_df = skew.mark_first_per_key(skewed, ["key"], [F.desc("value")], "first")
    assert plan_of(marked_df).count("rangepartitioning") == 1
    assert_same_rows(marked_df.drop("first"), collect_rows(skewed))
    assert_same_rows(
        marked_df.filter("first").drop("first"),
        collect_rows(skewed.groupBy("key").max("value")),
    )


@pytest.mark.parametrize("kept", ["true", "key != 'hot'"])
def test_marked_row_includes_row_count_for_key(skewed, kept):
    filtered_df = skewed.filter(kept)
    marked_df = skew.mark_first_per_key(
        filtered_df, ["key"], [F.desc("value")], "first", count="rows"
    )
    expected_df = filtered_df.groupBy("key").agg(F.max("value"), F.count("*"))
    assert_same_rows(marked_df.filter("first").drop("first"), collect_rows(expected_df))


def test_mark_first_per_key_scales_task_count_with_single_sort(shuffling, monkeypatch):
    monkeypatch.setattr(skew, "SORTED_ROWS_PER_TASK", 500)
    marked_df = skew.mark_first_per_key(
        shuffling.range(20_000), ["id"], [(F.col("id") > 0).desc()], "first", "rows"
    )
    assert plan_of(marked_df).count("Sort [") == 1
    assert _get_largest_task_share(marked_df) < 1_000 / 20_000


def test_skewed_county_is_preaggregated_before_window(skewed):
    counties_df = skewed.fillna("null").select(
        F.col("key").alias("fips"), (F.col("value") % 7).alias("year"), "value"
    )
    series_df = build_county_series(counties_df)
    assert "partial_max" in plan_of(series_df)
    assert_same_rows(series_df, collect_rows(deduplicate_by_county_year(counties_df)))


def test_summary_join_broadcasts_when_small_and_salts_when_large(skewed):
    for max_rows, is_broadcast in [(5_002, True), (5_001, False)]:
        joined_df = reuse.join_summary(
            skewed,
            skewed.groupBy("key").count(),
            skewed.select("key"),
            max_rows=max_rows,
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
        assert joined_df.count() == 30_000
        assert _get_largest_task_share(joined_df) < 0.25


def test_lookup_is_broadcast_only_within_byte_limit(shuffling, monkeypatch):
    monkeypatch.setattr(reuse, "MAX_BROADCAST_BYTES", 1_000)
    for row_count, name_length, is_broadcast in [
        (10, 1, True),
        (100, 1, False),
        (10, 100, False),
    ]:
        lookup_df = reuse.materialize_lookup(
            shuffling.range(row_count).withColumn("name", F.lit("x" * name_length))
        )
        assert (
            "Broadcast" in plan_of(shuffling.range(5).join(lookup_df, "id"))
        ) == is_broadcast


def test_range_partitioned_row_numbers_match_sort_order(shuffling):
    rng = random.Random(1)
    rows = [(rng.choice("aaaab"), value) for value in rng.sample(range(10**6), 3_000)]
    df = make_df(shuffling, rows, {"key": "string", "value": "int"})
    sort_columns = ["key", "value"]
    assert_same_rows(
        ranking.add_global_row_numbers(df, sort_columns),
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)],
    )
    groups = [sorted(row for row in rows if row[0] == key) for key in "ab"]
    expected = [
        (*row, row_number, len(group))
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        ranking.add_group_row_numbers(
            ranking.assign_range_slices(df, sort_columns), ["key"], ["value"]
        ),
        expected,
    )


def test_finds_connected_components_in_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *((node, node + 1) for node in range(100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((20_000, node) for node in range(10_000, 17_000)),
        *(tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)),
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    edges_df = make_df(
        spark,
        {(max(edge), min(edge)) for edge in edges},
        {"node": "int", "parent": "int"},
    )
    assert_same_rows(
        find_component_roots(edges_df),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_fuzzy_join_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(3)

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "a", "😀"])
                + name[position + rng.randrange(2) :]
            )
        return name

    names = sorted(
        {
            "".join(rng.choices("abé ", k=rng.choice([*range(20), 60])))
            for _ in range(90)
        }
    )
    variants = sorted({apply_random_edits(name) for name in names for _ in range(5)})
    schema = {"block": "string", "name": "string"}
    variants_df = make_df(spark, [("x", name) for name in variants], schema).withColumn(
        "variant", F.col("name")
    )
    areas_df = make_df(
        spark, [(block, name) for name in names for block in "xy"], schema
    ).withColumn("area", F.concat("block", "name"))
    pairs = (
        (variant, name)
        for variant in variants
        for name in names
        if abs(len(variant) - len(name)) <= 2
    )
    expected = [
        (variant, f"x{name}", distance)
        for variant, name in pairs
        if (distance := edit_distance(variant, name)) <= 2
    ]
    assert_same_rows(
        join_within_two_edits(variants_df, areas_df, "block", "name"), expected
    )


@pytest.mark.parametrize(
    ("scattered", "copies"), [(600, 300), (20, 6), (3, 0), (1, 0), (0, 0)]
)
def test_nearest_neighbors_are_exact_with_full_search_radius(
    spark, monkeypatch, scattered, copies
):
    monkeypatch.setattr(neighbors, "_LEVELS_PER_PASS", 3)
    vectors = np.vstack(
        [
            np.random.default_rng(4).gamma(4, size=(scattered, 4)).round(),
            np.full((copies, 4), 3.0),
        ]
    )
    points_df = make_df(
        spark,
        [(str(index), list(vector)) for index, vector in enumerate(vectors)],
        {"id": "string", "vector": "array<double>"},
    )
    actual = collect_rows(neighbors.find_nearest_neighbors(points_df, 5, cell_rows=16))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    expected = [
        (str(index), rank, distance)
        for index, row in enumerate(distances)
        for rank, distance in enumerate(np.sort(row)[1:6], 1)
    ]
    assert_same_rows(
        [(point_id, rank, distance) for point_id, rank, _, distance in actual], expected
    )
    assert all(
        point_id != neighbor_id
        and distance == pytest.approx(distances[int(point_id), int(neighbor_id)])
        for point_id, _, neighbor_id, distance in actual
    )
    assert len(
        {(point_id, neighbor_id) for point_id, _, neighbor_id, _ in actual}
    ) == len(actual)


def test_fuzzy_join_limits_candidates_for_long_common_suffix(spark, monkeypatch):
    rng = random.Random(4)
    candidate_dfs = []
    find_candidates = near_names._candidates
    monkeypatch.setattr(
        near_names,
        "_candidates",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[-1],
    )
    prefixes = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(700)]
    prefixes += [f"x{prefix[:5]}{prefix[6:]}" for prefix in prefixes[:40]] + [
        prefix[2:] for prefix in prefixes[40:80]
    ]
    left_df, right_df = (
        make_df(
            spark,
            [
                ("TX", f"{prefix} consolidated city and borough area.", prefix)
                for prefix in subset
            ],
            schema,
        )
        for subset, schema in [
            (prefixes[400:], dict.fromkeys(["state", "name", "one"], "string")),
            (prefixes[:400], dict.fromkeys(["state", "name", "other"], "string")),
        ]
    )
    expected_df = (
        left_df.crossJoin(right_df)
        .selectExpr("one", "other", "levenshtein(one, other) AS edits")
        .filter("edits <= 2")
    )
    assert_same_rows(
        join_within_two_edits(left_df, right_df, "state", "name"),
        collect_rows(expected_df),
    )
    assert 80 <= candidate_dfs[-1].distinct().count() < 400
