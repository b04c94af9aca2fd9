"""Tests for streaming job output after each micro-batch and after replay on restart."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from laborlake.plans.ingest import load_workbooks
from laborlake.schemas import RAW_SCHEMA, REVISIONS_SCHEMA, WORKBOOK_FILES_SCHEMA
from laborlake.sources.parquet import read_yearly_parquet
from laborlake.streaming import county_log, raw_zone, revisions, totals
from laborlake.streaming.county_log import CountyLog
from laborlake.streaming.feeds import Feed
from tests.builders import (
    START_TIME,
    make_data_cells,
    get_data_file_mtimes,
    make_employment_workbook,
    make_df,
    make_raw_row,
    make_revision,
    write_table,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


def write_input_batch(feed: Feed, rows, schema=REVISIONS_SCHEMA) -> None:
    input_dir = Path(feed.inbox)
    write_table(input_dir / "_arriving", rows, schema)
    (input_dir / "_arriving").rename(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )


def delete_last_commit(feed: Feed) -> None:
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    commits_dir = Path(feed.checkpoint) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_latest_valid_workbook_version_replaces_older_versions(spark, feed, lake):
    def make_version(file_id, day, content, path="a/laucnty05.xlsx"):
        return file_id, path, START_TIME + timedelta(days=day), content

    def run_stream():
        raw_zone.ingest_workbook_feed(spark, feed, lake).awaitTermination()
        return read_yearly_parquet(
            spark, lake.raw, raw_zone.RAW_WITH_LINEAGE_SCHEMA
        ).select("file_id", "row_no", "fips")

    workbook = make_employment_workbook(
        make_data_cells("01001"), make_data_cells("01003")
    )
    version_2006 = make_version(
        9,
        1,
        make_employment_workbook(make_data_cells("09009", 2006)),
        "a/laucnty06.xlsx",
    )
    write_input_batch(
        feed,
        [make_version(5, 2, workbook), make_version(5, 2, workbook), version_2006],
        WORKBOOK_FILES_SCHEMA,
    )
    expected = [(5, 7, "01001"), (5, 8, "01003"), (9, 7, "09009")]
    assert_same_rows(run_stream(), expected)

    delete_last_commit(feed)
    write_input_batch(
        feed,
        [
            make_version(6, 1, make_employment_workbook(make_data_cells("older"))),
            make_version(7, 9, b"cut"),
        ],
        WORKBOOK_FILES_SCHEMA,
    )
    assert_same_rows(run_stream(), expected)

    empty_version = make_version(2, 3, make_employment_workbook(), "a/laucnty06.xlsx")
    write_input_batch(
        feed,
        [
            make_version(1, 3, make_employment_workbook(make_data_cells("01005"))),
            empty_version,
        ],
        WORKBOOK_FILES_SCHEMA,
    )
    assert_same_rows(run_stream(), [(1, 7, "01005")])
    delete_last_commit(feed)
    assert_same_rows(run_stream(), [(1, 7, "01005")])
    assert_same_rows(
        raw_zone.read_rejected_versions(spark, lake).select("file_id", "verdict"),
        [(7, "unreadable")],
    )

    original_mtimes = get_data_file_mtimes(lake.raw)
    write_input_batch(
        feed,
        [
            make_version(
                3,
                4,
                make_employment_workbook(make_data_cells("02002")),
                "b/laucnty05.xlsx",
            )
        ],
        WORKBOOK_FILES_SCHEMA,
    )
    assert_same_rows(run_stream(), [(1, 7, "01005"), (3, 7, "02002")])
    assert original_mtimes.items() < get_data_file_mtimes(lake.raw).items()


def test_enriched_rows_are_appended_exactly_once(spark, feed, table):
    def run_stream():
        raw_zone.enrich_raw_feed(spark, feed, table).awaitTermination()
        return raw_zone.read_streamed_panel(spark, table).select("year", "state_full")

    write_input_batch(feed, [make_raw_row(), make_raw_row()], RAW_SCHEMA)
    assert_same_rows(run_stream(), [(2005, "Alabama")] * 2)
    delete_last_commit(feed)
    write_input_batch(feed, [make_raw_row(year=1990), {}], RAW_SCHEMA)
    assert_same_rows(
        run_stream(),
        [(2005, "Alabama"), (2005, "Alabama"), (1990, "Alabama"), (None, None)],
    )


def test_only_newer_revision_restores_withdrawn_key(spark, feed, table):
    def run_stream():
        revisions.track_latest_figures(spark, feed, table).awaitTermination()
        return sorted(
            row.revision_id
            for row in revisions.read_latest_figures(spark, table).collect()
        )

    write_input_batch(
        feed, [make_revision(1, day=1), make_revision(2, day=5, year=2006)]
    )
    assert run_stream() == [1, 2]
    write_input_batch(feed, [make_revision(3, day=3, withdrawn=True)])
    assert run_stream() == [2]
    delete_last_commit(feed)
    write_input_batch(
        feed, [make_revision(4, day=2), make_revision(5, day=4, year=2006)]
    )
    assert run_stream() == [2]
    write_input_batch(feed, [make_revision(6, day=3)])
    assert run_stream() == [2, 6]


def test_totals_exclude_superseded_records(spark, feed, table):
    raw_df = make_df(
        spark,
        [
            make_raw_row(),
            make_raw_row(labor_force=0),
            make_raw_row("01003"),
            make_raw_row("02001"),
        ],
    )

    def run_stream():
        totals.track_state_year_totals(raw_df, feed, table).awaitTermination()
        return totals.read_state_year_totals(spark, table).select(
            "state_fips", "counties", "labor_force"
        )

    write_input_batch(
        feed,
        [
            make_revision(1, day=5, labor_force=500),
            make_revision(2, day=5, withdrawn=True, fips="02001"),
        ],
    )
    assert_same_rows(run_stream(), [("01", 2, 2500)])
    delete_last_commit(feed)
    write_input_batch(
        feed,
        [
            make_revision(1, day=5, labor_force=500),
            make_revision(3, day=1, fips="02001"),
            make_revision(4, day=1, fips="03001"),
        ],
    )
    assert_same_rows(run_stream(), [("01", 2, 2500), ("03", 1, 2000)])


def test_duplicate_and_late_revisions_count_once_on_release_date(spark, feed, table):
    def run_stream():
        revisions.count_daily_revisions(spark, feed, table).awaitTermination()
        return revisions.read_daily_counts(spark, table).drop("last_received_at")

    write_input_batch(feed, [make_revision(1, day=0.99), make_revision(2, day=300)])
    run_stream()
    delete_last_commit(feed)
    write_input_batch(
        feed,
        [
            make_revision(1, day=0.99),
            make_revision(3, day=0, withdrawn=True)
            | {"received_at": START_TIME + timedelta(days=301)},
        ],
    )
    assert_same_rows(
        run_stream(),
        [
            (START_TIME.date(), 2, 1, 1),
            (START_TIME.date() + timedelta(days=300), 1, 0, 0),
        ],
    )


def test_revision_alerts_are_emitted_exactly_once(spark, feed, table):
    raw_df = make_df(
        spark,
        [make_raw_row(unemployed=100), make_raw_row(unemployed=900, labor_force=0)],
    )

    def run_stream():
        revisions.raise_revision_alerts(raw_df, feed, table).awaitTermination()
        return revisions.read_alerts(spark, table).select("revision_id", "alert")

    write_input_batch(
        feed,
        [
            make_revision(1, day=1, unemployed=111),
            make_revision(2, day=1, unemployed=110),
        ],
    )
    assert_same_rows(run_stream(), [(1, "large_change")])
    delete_last_commit(feed)
    write_input_batch(
        feed,
        [
            make_revision(1, day=1, unemployed=111),
            make_revision(3, day=1, withdrawn=True),
            make_revision(4, day=1, year=1990),
        ],
    )
    assert_same_rows(
        run_stream(), [(1, "large_change"), (3, "withdrawn"), (4, "new_figure")]
    )


def test_query_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, feed, table
):
    original_conf = spark.conf.getAll
    write_input_batch(feed, [make_revision(1, day=1)])
    query = revisions.count_daily_revisions(
        spark, replace(feed, interval="1 second", state_partitions=2), table
    )
    try:
        query.processAllAvailable()
        write_input_batch(feed, [make_revision(2, day=1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert revisions.read_daily_counts(spark, table).first().revisions == 2
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_streaming_ingest_replaces_batch_loaded_rows(spark, feed, lake):
    versions = [
        (1, "a/laucnty05.xlsx", START_TIME, make_employment_workbook(make_data_cells()))
    ]
    load_workbooks(make_df(spark, versions, WORKBOOK_FILES_SCHEMA), lake, 2005, 2005)
    write_input_batch(feed, versions, WORKBOOK_FILES_SCHEMA)
    raw_zone.ingest_workbook_feed(spark, feed, lake).awaitTermination()
    assert_same_rows(read_yearly_parquet(spark, lake.raw).select("fips"), [("01001",)])


def test_single_key_batch_reads_only_matching_bucket(spark, feed, table):
    raw_df = make_df(
        spark,
        [
            make_raw_row(f"01{county:03}", year)
            for county in range(100)
            for year in (2004, 2005)
        ],
    )
    write_input_batch(feed, [])
    totals.track_state_year_totals(raw_df, feed, table).awaitTermination()
    log = CountyLog.open(spark, f"{table}/contributions", RAW_SCHEMA)
    assert {
        row.year for row in log.near(make_df(spark, [make_raw_row()])).collect()
    } == {2005}
    files = Path(log.folder).rglob("*.parquet")
    other_bucket_files = [
        path for path in files if "01001" not in pq.read_table(path)["fips"].to_pylist()
    ]
    assert len(other_bucket_files) == log.buckets - 1
    for path in other_bucket_files:
        # Corrupt the file so the job fails if it reads this bucket.
        path.write_bytes(b"not parquet")
    write_input_batch(feed, [make_revision(1, day=1, labor_force=500)])
    totals.track_state_year_totals(raw_df, feed, table).awaitTermination()
    totals_df = totals.read_state_year_totals(spark, table).select(
        "year", "labor_force"
    )
    assert_same_rows(totals_df, [(2004, 200_000), (2005, 198_500)])


def test_long_log_is_covered_by_few_contiguous_batch_ranges():
    for end in (0, 1, 15, 16, 17, 256, 4_095, 1_000_000):
        ranges = list(county_log._iter_batch_ranges(end))[::-1]
        assert [0, *(batch_range.stop for batch_range in ranges)] == [
            *(batch_range.start for batch_range in ranges),
            end,
        ]
        assert len(ranges) == sum(int(digit, 16) for digit in f"{end:x}")


def test_compacted_batches_are_read_once_after_replay(spark, table, monkeypatch):
    monkeypatch.setattr(county_log, "FAN_IN", 2)
    log = CountyLog(table, RAW_SCHEMA, 2)
    keys_df = make_df(spark, [make_raw_row()])
    for batch_id in (county_log.PUBLISHED_BATCH_ID, 0, 1, 2, 3, 3, 4):
        log.append(
            make_df(
                spark,
                [] if batch_id == 2 else [make_raw_row(labor_force=1_000 + batch_id)],
            ),
            batch_id,
        )
    assert_same_rows(
        log.near(keys_df, before=1).select("labor_force"), [(999,), (1_000,)]
    )
    result_df = log.near(keys_df, before=5)
    assert_same_rows(
        result_df.select("labor_force"),
        [(999,), (1_000,), (1_001,), (1_003,), (1_004,)],
    )
    assert {Path(file).parts[-3] for file in result_df.inputFiles()} == {
        "batch=-1",
        "batch=0-to-3",
        "batch=4",
    }
