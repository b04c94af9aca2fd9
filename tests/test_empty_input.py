"""Empty-input tests for jobs that write data, iterate or fit models."""

import pytest

from laborlake.cli import find_queries
from laborlake.snapshot import TABLE_SCHEMAS
from tests.builders import write_table
from tests.comparing import assert_same_rows

QUERIES = find_queries()


@pytest.fixture(scope="module")
def empty_snapshot(tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_table(snapshot_dir / f"{name}.parquet", [], schema)
    return str(snapshot_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backfill_and_publish",
        "compact_raw_zone",
        "register_raw_external_table",
        "link_recoded_counties",
        "county_and_year_effects",
        "impute_unreported_rates",
        "stream_latest_figures",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_snapshot, name):
    assert QUERIES[name](spark, empty_snapshot).isEmpty()


def test_cube_returns_grand_total_row_for_empty_input(spark, empty_snapshot):
    assert_same_rows(
        QUERIES["dashboard_cube"](spark, empty_snapshot),
        [("all", None, None, 0, None, None, None)],
    )
