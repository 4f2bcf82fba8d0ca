"""Tests for the Parquet report table, including which partitions corrections rewrite and lookups scan."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    find_changed_folders,
    snapshot_mtimes,
    create_df,
    hour,
    key,
)
from viewcrest.jobs.landing import compact_days, get_daily_series_table
from viewcrest.jobs.report_inputs import BlacklistVersionLog
from viewcrest.jobs.report_table import (
    find_ranked_pages_between,
    overwrite_restated,
    refresh_after_edits,
    get_report_table,
    store_report,
)
from viewcrest.operators import partitioning
from viewcrest.schemas import HOURLY_VIEW_SCHEMA, PAGE_SCHEMA, TABLE_SCHEMAS

RECORDS = [
    (hour(0), "aa", "A", 5),
    (hour(0), "aa", "Runner_up", 4),
    (hour(0), None, "A", 1),
    (hour(1), "aa", "B", 3),
    (hour(1), "bb", "B", 2),
    (hour(2), "aa", "Banned", 9),
    (hour(3), "aa", "B", 1),
]


@pytest.fixture
def inputs(spark):
    return create_df(spark, RECORDS, HOURLY_VIEW_SCHEMA), create_df(
        spark, [("aa", "Banned")], PAGE_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, inputs):
    report_table = get_report_table(spark, str(tmp_path / "report"))
    store_report(report_table, *inputs, top_n=1)
    return report_table


def partition_folder_names(*offsets):
    return {f"datetime={key(offset)}" for offset in offsets}


def test_writes_one_lz4_parquet_file_per_hourly_partition(spark, table):
    files = list(Path(table.location).glob("*/part-*.parquet"))
    assert sorted(path.parent.name for path in files) == sorted(
        partition_folder_names(0, 1, 3)
    )
    assert all("lz4" in path.name for path in files)
    assert dict(spark.read.parquet(table.location).dtypes)["datetime"] == "string"


def test_restatement_replaces_adds_and_clears_only_restated_partitions(
    spark, table, inputs
):
    restated_rows = [
        (hour(1), "cc", "Superseded", 7, hour(10)),
        (hour(1), "aa", "New", 1, hour(11)),
        (hour(3), "aa", "Banned", 1, hour(10)),
        (hour(4), "aa", "Added", 1, hour(10)),
    ]
    restated_df = create_df(spark, restated_rows, TABLE_SCHEMAS["restated_views"])
    expected_unchanged = [(key(0), "aa", "A", 5), (key(0), None, "A", 1)]
    expected_restated = [(key(1), "aa", "New", 1), (key(4), "aa", "Added", 1)]
    for _ in range(2):
        mtimes_before = snapshot_mtimes(table.location)
        assert overwrite_restated(table, restated_df, inputs[1]) == [
            key(1),
            key(3),
            key(4),
        ]
        assert find_changed_folders(
            mtimes_before, snapshot_mtimes(table.location)
        ) == partition_folder_names(1, 3, 4)
        assert_rows_equal(table.read(), expected_unchanged + expected_restated)


@pytest.mark.usefixtures("either_join")
def test_refresh_rewrites_only_partitions_affected_by_blacklist_changes(
    spark, table, inputs
):
    edit_rows = [
        (1, hour(9), "add", "aa", "A"),
        (2, hour(9), "remove", "aa", "Banned"),
        (3, hour(9), "add", "aa", "B"),
        (4, hour(9), "remove", "aa", "B"),
    ]
    edits_df = create_df(spark, edit_rows, TABLE_SCHEMAS["blacklist_edits"])
    expected = [(f"{row[0]:%Y-%m-%d-%H}", *row[1:]) for row in RECORDS[1:]]
    for offsets in [(0, 2), ()]:
        mtimes_before = snapshot_mtimes(table.location)
        assert refresh_after_edits(table, *inputs, edits_df, top_n=1) == list(
            map(key, offsets)
        )
        assert find_changed_folders(
            mtimes_before, snapshot_mtimes(table.location)
        ) == partition_folder_names(*offsets)
        assert_rows_equal(table.read(), expected)


def create_edits_df(spark, *edits):
    rows = [
        (edit_id, hour(9), action, "aa", title)
        for edit_id, (action, title) in enumerate(edits)
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["blacklist_edits"])


@pytest.mark.parametrize("first_run_ends", [True, False])
def test_page_is_restored_when_removed_from_blacklist(
    spark, table, inputs, monkeypatch, first_run_ends
):
    original_rows = table.read().collect()
    with monkeypatch.context() as patch:
        if not first_run_ends:
            patch.setattr(BlacklistVersionLog, "settle", lambda _: None)
        assert refresh_after_edits(
            table, *inputs, create_edits_df(spark, ("add", "A")), 1
        ) == [key(0)]
    reverted_edits_df = create_edits_df(spark, ("add", "A"), ("remove", "A"))
    assert refresh_after_edits(table, *inputs, reverted_edits_df, 1) == [key(0)]
    assert_rows_equal(table.read(), original_rows)


def test_refresh_ranks_restated_hour_from_restated_rows(spark, table, inputs):
    restated_rows = [
        (hour(0), "aa", "A", 100, hour(10)),
        (hour(0), "aa", "Fixed", 99, hour(10)),
    ]
    restated_df = create_df(spark, restated_rows, TABLE_SCHEMAS["restated_views"])
    edits_df = create_edits_df(spark, ("add", "A"))
    for _ in range(2):
        overwrite_restated(table, restated_df, inputs[1], top_n=1)
        refresh_after_edits(table, *inputs, edits_df, top_n=1)
        assert_rows_equal(table.read([key(0)]), [(key(0), "aa", "Fixed", 99)])
    store_report(table, *inputs, top_n=1)
    refresh_after_edits(table, *inputs, edits_df, top_n=1)
    assert_rows_equal(
        table.read([key(0)]), [(key(0), "aa", "Runner_up", 4), (key(0), None, "A", 1)]
    )


def test_lookup_prunes_partitions_outside_range(table):
    ranked_pages_df = find_ranked_pages_between(table, key(1), key(3))
    assert {
        Path(path).parent.name for path in ranked_pages_df.inputFiles()
    } == partition_folder_names(1)
    assert_rows_equal(
        ranked_pages_df,
        [("aa", "B", 1, key(1), key(1), 3), ("bb", "B", 1, key(1), key(1), 2)],
    )


def test_store_report_clears_partition_with_no_remaining_rows(spark, table, inputs):
    store_report(table, inputs[0], create_df(spark, [("aa", "B")], PAGE_SCHEMA))
    assert table.read([key(3)]).isEmpty()


def test_daily_series_rerun_overwrites_only_that_day(spark, tmp_path, inputs):
    series_table = get_daily_series_table(spark, str(tmp_path / "series"))
    compact_days(series_table, inputs[0])
    mtimes_before = snapshot_mtimes(series_table.location)
    compact_days(
        series_table, create_df(spark, [(hour(3), "aa", "C", 8)], HOURLY_VIEW_SCHEMA)
    )
    assert find_changed_folders(
        mtimes_before, snapshot_mtimes(series_table.location)
    ) == {"view_day=2024-03-01"}
    expected = (hour(3).date(), "aa", "C", 8, 1, [0, 8, *[0] * 22])
    assert_rows_equal(series_table.read(["2024-03-01"]), [expected])
    compact_days(
        series_table, create_df(spark, [(hour(3), "aa", "C", 0)], HOURLY_VIEW_SCHEMA)
    )
    assert series_table.read(["2024-03-01"]).isEmpty()


@pytest.mark.parametrize("n_pages", [400, 1600])
def test_compaction_bounds_rows_per_task_as_volume_grows(
    spark, tmp_path, monkeypatch, n_pages
):
    monkeypatch.setattr(partitioning, "ROWS_PER_RANGE", 100, raising=False)
    titles = [f"P{i}" for i in range(n_pages)]
    series_table = get_daily_series_table(spark, str(tmp_path))
    compact_days(
        series_table,
        create_df(
            spark, [(hour(3), "aa", title, 8) for title in titles], HOURLY_VIEW_SCHEMA
        ),
    )
    files = tmp_path.glob("view_day=*/part-*")
    assert max(pq.read_metadata(path).num_rows for path in files) <= 200
    hourly_counts = [0, 8, *[0] * 22]
    assert_rows_equal(
        series_table.read(),
        [(hour(3).date(), "aa", title, 8, 1, hourly_counts) for title in titles],
    )
