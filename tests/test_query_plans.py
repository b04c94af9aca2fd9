"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from laborlake.cli import find_queries
from tests.comparing import plan_of

QUERIES = find_queries()


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "enrich_employment",
        "parse_numeric",
        "report_unparsable_cells",
        "report_malformed_csv_lines",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, sample_snapshot, name):
    plan = plan_of(QUERIES[name](spark, sample_snapshot))
    assert _count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "county_year_over_year",
        "county_moving_rate",
        "high_unemployment_spells",
        "recession_recovery",
        "county_long_run_growth",
        "interpolate_missing_years",
        "flag_labor_force_spikes",
    ],
)
def test_county_history_queries_shuffle_once_with_column_pruning_and_pushdown(
    spark, sample_snapshot, name
):
    plan = plan_of(QUERIES[name](spark, sample_snapshot))
    assert _count_shuffles(plan) == 1
    assert "county_state" not in plan
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize("name", ["top_counties_by_state_year", "relocation_shortlist"])
def test_top_n_queries_apply_limit_before_shuffle(spark, sample_snapshot, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, sample_snapshot))
    )


def test_dashboard_year_filter_prunes_partitions(spark, sample_snapshot):
    assert re.search(
        r"PartitionFilters: \[year#\d+ IN",
        plan_of(QUERIES["dashboard_filter_panel"](spark, sample_snapshot)),
    )
