"""Tests for repairing malformed area codes."""

from laborlake.quality import area_codes, queries
from tests.builders import make_df, make_raw_row, values
from tests.comparing import assert_same_rows


def test_applies_only_verified_repairs(spark):
    # Each entry is a synthetic corruption of the codes in the same valid row.
    repairable = [
        {"state_fips": "1", "county_fips": "1", "fips": "11"},
        {"county_fips": "001 ", "fips": "01001 "},
        {"laus_code": "cn0100100000000"},
        {"laus_code": "0100100000000"},
        {"laus_code": None, "fips": None},
        {"state_fips": None, "fips": "1001"},
    ]
    unrepairable = [
        {"laus_code": "CN0200200000000"},
        {"county_fips": None, "fips": None},
        {"county_fips": "1" * 12},
    ]
    rows = [
        make_raw_row() | overrides for overrides in [{}, *repairable, *unrepairable]
    ]
    expected = [
        make_raw_row(code_status="sound"),
        *[make_raw_row(code_status="repaired")] * len(repairable),
        *(
            make_raw_row(code_status="unrepairable") | overrides
            for overrides in unrepairable
        ),
    ]
    repaired_df = area_codes.repair_area_codes(make_df(spark, rows))
    assert_same_rows(repaired_df, values(expected, repaired_df.columns))


def test_repaired_rows_pass_validation(spark, awkward_snapshot, awkward_db):
    repaired_df = queries.repair_area_codes(spark, awkward_snapshot)
    status_counts = dict(repaired_df.groupBy("code_status").count().collect())
    assert status_counts["repaired"] > 0
    assert sum(status_counts.values()) == len(awkward_db.table("raw_employment"))
    assert area_codes.check_area_codes(
        repaired_df.filter("code_status != 'unrepairable'")
    ).isEmpty()
