"""Tests for incremental daily revisions of the stored report."""

from datetime import date, timedelta

import pytest

from tests.support import (
    assert_rows_equal,
    find_changed_folders,
    snapshot_mtimes,
    create_df,
    hour,
    write_tables,
)
from viewcrest.cli import main
from viewcrest.jobs import report_history
from viewcrest.jobs.arrivals import BatchMismatchError
from viewcrest.jobs.report_history import (
    ReportSources,
    build_rank_history,
    read_report_as_of,
    revise_report,
    get_revisions_table,
)
from viewcrest.schemas import TABLE_SCHEMAS
from viewcrest.sinks import table as stored_tables
from viewcrest.sinks.table import IncompleteWriteError


def day(offset):
    return date(2024, 2, 29) + timedelta(days=offset)


def timestamp_on_day(offset):
    return hour(24 * offset + 1)


RECORDS = [
    (hour(0), None, "A", 9, timestamp_on_day(0)),
    (hour(0), None, "B", 4, timestamp_on_day(0)),
]
RESTATED = [(hour(0), "aa", None, None, timestamp_on_day(4))]
EDITS = [
    (1, timestamp_on_day(1), "add", "bb", "C"),
    (2, timestamp_on_day(2), "remove", "bb", "C"),
]
RECORDS += [
    (hour(1), "bb", "C", 7, timestamp_on_day(0)),
    (hour(1), "bb", "D", 1, timestamp_on_day(0)),
]
RECORDS += [
    (hour(0), None, "Late", 20, timestamp_on_day(2)),
    (hour(0), None, "Superseded", 99, timestamp_on_day(4)),
]
EXPECTED_HISTORY = [
    (hour(0), None, 1, day(0), day(2), "A", 9),
    (hour(0), None, 1, day(2), day(4), "Late", 20),
    (hour(0), "aa", 1, day(4), None, None, None),
    (hour(1), "bb", 1, day(0), day(1), "C", 7),
    (hour(1), "bb", 1, day(1), day(2), "D", 1),
    (hour(1), "bb", 1, day(2), None, "C", 7),
]


def build_input_tables(records=RECORDS):
    return dict(
        page_views=records, restated_views=RESTATED, blacklist=[], blacklist_edits=EDITS
    )


def build_sources(spark, records=RECORDS):
    source_dfs = (
        create_df(spark, rows, TABLE_SCHEMAS[name])
        for name, rows in build_input_tables(records).items()
    )
    return ReportSources(*source_dfs)


def test_revisions_are_append_only_and_resume_after_failure(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    table = get_revisions_table(spark, str(tmp_path))
    assert revise_report(table, build_sources(spark), before=day(1), top_n=1) == [
        str(day(0))
    ]
    initial_mtimes = snapshot_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stored_tables, "move_in", raise_connection_error)
        revise_report(table, build_sources(spark), top_n=1)
    with pytest.raises(IncompleteWriteError):
        build_rank_history(table)

    assert revise_report(table, build_sources(spark), top_n=1) == [
        str(day(2)),
        str(day(4)),
    ]
    final_mtimes = snapshot_mtimes(tmp_path)
    assert find_changed_folders(initial_mtimes, final_mtimes) == {
        f"valid_from={day(offset)}" for offset in (1, 2, 4)
    }
    assert_rows_equal(build_rank_history(table), EXPECTED_HISTORY)
    expected_as_of = [(hour(0), None, "A", 9, 1), (hour(1), "bb", "D", 1, 1)]
    assert_rows_equal(read_report_as_of(table, day(1)), expected_as_of)

    assert revise_report(table, build_sources(spark), top_n=1) == []
    for past_day in (2, 3):
        backdated_sources = build_sources(
            spark, [*RECORDS, (hour(1), "bb", "E", 50, timestamp_on_day(past_day))]
        )
        with pytest.raises(BatchMismatchError, match=str(day(past_day))):
            revise_report(table, backdated_sources, top_n=1)
    assert snapshot_mtimes(tmp_path) == final_mtimes


def test_cli_revises_report_and_exports_as_of_snapshot(spark, tmp_path):
    data_dir = write_tables(tmp_path, build_input_tables())
    table_dir = tmp_path / "table"
    output_dir = tmp_path / "out"
    main(
        f"revise-report --data {data_dir} --table {table_dir} --top 1 --before {day(2)}".split()
    )
    main(
        f"report-history --table {table_dir} --as-of {day(0)} --output {output_dir}".split()
    )
    expected_as_of = [(hour(0), None, "A", 9, 1), (hour(1), "bb", "C", 7, 1)]
    assert_rows_equal(spark.read.parquet(str(output_dir)), expected_as_of)


def test_blacklist_edit_does_not_rerank_long_tail(spark, tmp_path, monkeypatch):
    original_hourly_report = report_history.hourly_report
    input_row_counts = []

    def hourly_report_spy(df, *args):
        input_row_counts.append(df.count())
        return original_hourly_report(df, *args)

    monkeypatch.setattr(report_history, "hourly_report", hourly_report_spy)
    long_tail_rows = [
        (hour(1), "bb", f"Tail_{i}", 0, timestamp_on_day(0)) for i in range(500)
    ]
    table = get_revisions_table(spark, str(tmp_path))
    revise_report(table, build_sources(spark, RECORDS + long_tail_rows), top_n=1)
    assert_rows_equal(build_rank_history(table), EXPECTED_HISTORY)
    assert max(input_row_counts) <= len(RECORDS)
