"""Tests for the command-line interface."""

import pytest

from laborlake import cli, snapshot
from laborlake.schemas import REVISIONS_SCHEMA
from tests.builders import (
    make_data_cells,
    make_employment_workbook,
    make_revision,
    write_files,
    write_table,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("job", [job.__name__ for job in cli.JOBS])
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0
    assert "positional arguments" in capsys.readouterr().out


def test_ingest_upsert_and_publish_end_to_end(spark, tmp_path, lake, capsys):
    landing = write_files(
        tmp_path / "landing",
        {
            "laucnty05.xlsx": make_employment_workbook(
                make_data_cells(), make_data_cells("01003")
            )
        },
    )
    write_table(
        tmp_path / "inbox/feed.parquet",
        [make_revision(1, day=1, unemployed=500)],
        REVISIONS_SCHEMA,
    )
    inbox = str(tmp_path / "inbox")
    table = snapshot.new_table_name(spark, "panel")

    cli.main(
        [
            "ingest_workbooks",
            landing,
            lake.root,
            "--first",
            "2005",
            "--last",
            "2005",
            "--strict",
        ]
    )
    assert "2 rows accepted" in capsys.readouterr().out
    cli.main(
        [
            "raise_revision_alerts",
            lake.raw,
            inbox,
            f"{tmp_path}/checkpoint",
            f"{tmp_path}/alerts",
        ]
    )
    cli.main(["upsert_revisions", inbox, lake.root])
    cli.main(["enrich_and_publish", lake.root, table])

    assert [
        row.alert for row in spark.read.parquet(f"{tmp_path}/alerts").collect()
    ] == ["large_change"]
    assert_same_rows(
        spark.table(table).select("fips", "state_full", "unemployed"),
        [("01001", "Alabama", 500), ("01003", "Alabama", 82)],
    )


def test_lists_and_runs_queries(spark, sample_snapshot, tmp_path, capsys):
    cli.main(["queries"])
    assert "national_trend: National unemployment" in capsys.readouterr().out
    cli.main(
        ["query", "national_trend", sample_snapshot, "--output", f"{tmp_path}/trend"]
    )
    assert spark.read.parquet(f"{tmp_path}/trend").count() == 32
