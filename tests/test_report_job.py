"""End-to-end report job tests, from dump files to hourly partitions. Corrupt lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter

from tests.support import (
    ReportWorkspace,
    assert_rows_equal,
    find_changed_folders,
    snapshot_mtimes,
    create_df,
    hour,
    key,
    get_partition_sizes,
    get_physical_plan,
)
from viewcrest import storage
from viewcrest.jobs.hourly_report import (
    ExistingOutputPolicy,
    MissingInputError,
    WorkList,
    backfill,
    run_report,
)
from viewcrest.jobs.landing import ingest_dumps, get_landing_table
from viewcrest.jobs.quality_gate import (
    get_quality_table,
    get_quarantine_table,
    run_gated_report,
)
from viewcrest.schemas import REPORT_SCHEMA
from viewcrest.sinks.report_folders import HourlyReportSink
from viewcrest.sources import dumps


@pytest.mark.usefixtures("either_join")
def test_writes_one_sorted_file_per_hour_without_blacklisted_pages(spark, site):
    site.blacklist.write_text("aa Banned\nbb\n\n")
    site.add_dump(
        0, ["bb Banned 1 0", "aa Low 1 0", "aa Banned 90 0", "aa B 5 0", "aa A 5 0"]
    )
    site.add_dump(1, ["aa Twice 2 0", "aa Once 3 0", "aa Twice 2 0"])
    work_list = run_report(spark, *site.locations, key(0), key(2), top_n=2)
    assert work_list == WorkList(due=[hour(0), hour(1)], skipped=[], missing=[])
    assert site.published(0) == ["aa A 5", "aa B 5", "bb Banned 1"]
    assert site.published(1) == ["aa Once 3", "aa Twice 2"]
    assert (site.folder(0) / "_SUCCESS").exists()


def test_special_characters_and_nulls_round_trip(spark, site):
    site.add_dump(
        0, ['#aa "open 5', "aa \tA\\\t 4", "aa \0 3", "aa NULL n/a", "aa  2", "   0"]
    )
    run_report(spark, *site.locations, key(0))
    expected_lines = [
        "  ",
        '#aa "open 5',
        "aa \tA\\\t 4",
        "aa \0 3",
        "aa  2",
        "aa NULL ",
    ]
    assert site.published(0) == expected_lines
    expected_rows = [
        ("#aa", '"open', 5),
        ("aa", "\tA\\\t", 4),
        ("aa", "\0", 3),
        ("aa", "NULL", None),
    ]
    report_df = HourlyReportSink(spark, str(site.output)).read()
    assert_rows_equal(
        report_df.drop("datetime"),
        [*expected_rows, ("aa", None, 2), (None, None, None)],
    )


def test_sink_rejects_value_containing_delimiter(spark, site):
    report_df = create_df(spark, [(key(0), "aa", "two words", 1)], REPORT_SCHEMA)
    with pytest.raises(PySparkException, match="cannot hold this page_title"):
        HourlyReportSink(spark, str(site.output)).write(report_df, [key(0)])
    assert not site.folder(0).exists()


def test_run_without_dates_reads_only_same_hour_yesterday(spark, site):
    site.add_dump(0, []).write_text("not gzip")
    dump_path = site.add_dump(1, ["aa A 1 0"])
    run_report(spark, *site.locations, now=datetime(2024, 3, 1, 23, 40))
    assert dump_path.parent.name == "2024-03"
    assert [path.name for path in site.output.glob("datetime=*")] == [
        "datetime=2024-02-29-23"
    ]


def test_skips_existing_partitions_even_if_incomplete(spark, site):
    for offset in range(3):
        site.add_dump(offset, ["aa A 1 0"])
    site.folder(0).mkdir(parents=True)
    run_report(spark, *site.locations, key(1))
    mtimes_before = snapshot_mtimes(site.output)
    work_list = run_report(spark, *site.locations, key(0), key(3))
    assert (work_list.skipped, work_list.due) == ([hour(0), hour(1)], [hour(2)])
    assert find_changed_folders(mtimes_before, snapshot_mtimes(site.output)) == {
        site.folder(2).name
    }


def test_rerun_and_empty_range_are_no_ops(spark, site):
    site.add_dump(0, ["aa A 1 0"])
    assert run_report(spark, *site.locations, key(1), key(0)) == WorkList([], [], [])
    assert not site.output.exists()
    run_report(spark, *site.locations, key(0))
    mtimes_before = snapshot_mtimes(site.output)
    assert run_report(spark, *site.locations, key(0)).due == []
    assert snapshot_mtimes(site.output) == mtimes_before


def test_hour_without_rows_is_committed_with_empty_file(spark, site):
    site.blacklist.write_text("aa A\n")
    site.add_dump(0, ["aa A 1 0"])
    site.add_dump(1, [])
    run_report(spark, *site.locations, key(0), key(2))
    assert site.published(0) == site.published(1) == []
    assert HourlyReportSink(spark, str(site.output)).finished() == {key(0), key(1)}


def test_overwrite_leaves_no_stale_rows(spark, site):
    site.add_dump(0, ["aa A 1 0", "bb B 1 0"])
    site.add_dump(1, ["aa A 1 0"])
    run_report(spark, *site.locations, key(0), key(2))
    site.add_dump(0, ["aa A 2 0"])
    site.add_dump(1, [])
    run_report(
        spark, *site.locations, key(0), key(2), existing=ExistingOutputPolicy.OVERWRITE
    )
    assert (site.published(0), site.published(1)) == (["aa A 2"], [])


def test_missing_dump_is_reported_without_blocking_other_hours(spark, site, caplog):
    site.add_dump(0, ["aa A 1 0"], suffix=".tmp")
    site.add_dump(1, ["aa B 1 0"])
    work_list = run_report(spark, *site.locations, key(0), key(2))
    assert work_list.missing == [hour(0)] and key(0) in caplog.text
    assert not site.folder(0).exists() and site.published(1) == ["aa B 1"]


def test_stop_at_missing_reports_hour_and_restart_processes_remaining_hours(
    spark, site
):
    for offset in (0, 2):
        site.add_dump(offset, ["aa A 1 0"])
    with pytest.raises(MissingInputError, match=key(1)) as exc_info:
        run_report(spark, *site.locations, key(0), key(3), stop_at_missing=True)
    assert exc_info.value.work.due == [hour(0)]
    mtimes_before = snapshot_mtimes(site.output)
    run_report(
        spark,
        *site.locations,
        key(0),
        key(3),
        existing=ExistingOutputPolicy.REDO_UNFINISHED,
    )
    assert find_changed_folders(mtimes_before, snapshot_mtimes(site.output)) == {
        site.folder(2).name
    }


def test_uncommitted_partition_is_ignored_on_read_and_reprocessed(
    spark, site, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    site.add_dump(0, ["aa A 1 0"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "touch", raise_connection_error)
        run_report(spark, *site.locations, key(0))
    (site.folder(0) / "part-99999.csv.gz").write_text("half a file")
    assert HourlyReportSink(spark, str(site.output)).read().isEmpty()
    run_report(
        spark, *site.locations, key(0), existing=ExistingOutputPolicy.REDO_UNFINISHED
    )
    assert site.published(0) == ["aa A 1"]


def test_missing_blacklist_fails_without_writing_output(spark, site):
    site.add_dump(0, ["aa A 1 0"])
    source_path, blacklist_path, output_path = site.locations
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_report(spark, source_path, f"{blacklist_path}-absent", output_path, key(0))
    assert not site.output.exists()


def test_multi_hour_run_matches_single_hour_runs(spark, site):
    for offset in range(3):
        site.add_dump(
            offset, [f"d{i % 2} P{i} {(i * (offset + 2)) % 7} 0" for i in range(80)]
        )
    source_path, blacklist_path, output_path = site.locations
    run_report(spark, source_path, blacklist_path, output_path, key(0), key(3))
    for offset in range(3):
        run_report(
            spark, source_path, blacklist_path, f"{output_path}-singly", key(offset)
        )
    single_hour_rows = HourlyReportSink(spark, f"{output_path}-singly").read().collect()
    assert len(single_hour_rows) == 3 * 2 * 25
    assert_rows_equal(HourlyReportSink(spark, output_path).read(), single_hour_rows)


@pytest.mark.parametrize("small_hours", [[], [1, 2]])
def test_oversized_dump_is_repartitioned_for_parsing(
    spark, site, monkeypatch, small_hours
):
    site.add_dump(0, [f"aa P{i} {i} 0" for i in range(40_000)])
    expected = [(hour(0), "aa", f"P{i}", i) for i in range(40_000)]
    for offset in small_hours:
        site.add_dump(offset, ["aa A 1 0"])
        expected.append((hour(offset), "aa", "A", 1))
    hours = [hour(offset) for offset in (0, *small_hours)]
    assert "hashpartitioning" not in get_physical_plan(
        dumps.read_dumps(spark, site.source, hours)
    )

    monkeypatch.setattr(dumps, "MIN_TASK_BYTES", 1000)
    views_df = dumps.read_dumps(spark, site.source, hours)
    assert_rows_equal(views_df, expected)
    assert max(get_partition_sizes(views_df)) < 20_000


def test_backfill_returns_status_and_counts_for_every_hour(spark, site):
    site.blacklist.write_text("aa Banned\n")
    site.add_dump(0, ["aa A 1 0"])
    site.add_dump(1, ["aa A 5 0", "aa B 3 0", "aa Banned 9 0", "", "bb C x 0"])
    site.add_dump(3, [" "])
    run_report(spark, *site.locations, key(0))
    summary_df = backfill(spark, *site.locations, key(0), key(4), top_n=1)
    site.add_dump(1, ["aa Changed_after_the_run 1 0"])
    assert_rows_equal(
        summary_df,
        [
            (key(0), "skipped", 0, 0, 0, 0),
            (key(1), "done", 4, 1, 2, 5),
            (key(2), "missing", 0, 0, 0, 0),
            (key(3), "done", 0, 0, 0, 0),
        ],
    )


def test_quality_gate_quarantines_invalid_lines_and_fails_hours_over_threshold(
    spark, site, tmp_path
):
    audit_dir = str(tmp_path / "audit")
    at_threshold_dump = site.add_dump(
        0, ["aa A 3 0", "aa  2 0", "aa B 1 0", "aa Bad x 0", ""]
    )
    over_threshold_dump = site.add_dump(1, ["aa A 1 0", " B 1 0", " B 1 0", "aa"])
    result = run_gated_report(
        spark, *site.locations, audit_dir, key(0), key(3), max_invalid_share=0.25
    )
    assert (result.published, result.failed, result.missing) == (
        [hour(0)],
        [hour(1)],
        [hour(2)],
    )
    assert (
        site.published(0) == ["aa A 3", "aa  2", "aa B 1"]
        and not site.folder(1).exists()
    )
    invalid_share_df = (
        get_quality_table(spark, audit_dir).read().select("datetime", "invalid_share")
    )
    assert_rows_equal(invalid_share_df, [(key(0), 0.25), (key(1), 0.75)])
    quarantined_row = (key(0), at_threshold_dump.name, "aa Bad x 0", "bad_count", 1)
    assert_rows_equal(
        get_quarantine_table(spark, audit_dir).read(),
        [
            quarantined_row,
            (key(1), over_threshold_dump.name, " B 1 0", "no_domain", 2),
            (key(1), over_threshold_dump.name, "aa", "no_count", 1),
        ],
    )

    site.add_dump(1, ["aa A 1 0"])
    assert run_gated_report(
        spark, *site.locations, audit_dir, key(0), key(2)
    ).published == [hour(1)]
    assert_rows_equal(get_quarantine_table(spark, audit_dir).read(), [quarantined_row])


def test_reingesting_dump_overwrites_its_partition(spark, site):
    table = get_landing_table(spark, str(site.output))
    site.add_dump(0, ["aa A 1 0", "aa A 1 0"])
    site.add_dump(1, ["bb B x 0"])
    site.add_dump(2, ["cc Gone 1 0"])
    ingest_dumps(table, str(site.source), key(0), key(3))
    site.add_dump(2, [""])
    assert ingest_dumps(table, str(site.source), key(1), key(4)).missing == [hour(3)]
    assert_rows_equal(
        table.read().drop("datetime"),
        [(hour(0), "aa", "A", 1)] * 2 + [(hour(1), "bb", "B", None)],
    )


@pytest.mark.parametrize("job", ["report", "gate", "backfill"])
def test_truncated_dump_fails_only_its_own_hour(spark, site, tmp_path, caplog, job):
    paths = [
        site.add_dump(n, [f"aa P{i} {i} 0" for i in range(5000)]) for n in range(3)
    ]
    paths[1].write_bytes(paths[1].read_bytes()[:-100])
    if job == "backfill":
        summary_rows = backfill(
            spark, *site.locations, key(0), key(3), top_n=1
        ).collect()
        assert (key(1), "unreadable", 0, 0, 0, 0) in summary_rows
    elif job == "gate":
        result = run_gated_report(
            spark, *site.locations, str(tmp_path), key(0), key(3), top_n=1
        )
        assert (result.published, result.unreadable) == ([hour(0), hour(2)], [hour(1)])
    else:
        work_list = run_report(spark, *site.locations, key(0), key(3), top_n=1)
        assert (work_list.due, work_list.unreadable) == ([hour(0), hour(2)], [hour(1)])
    assert site.published(0) == site.published(2) == ["aa P4999 4999"]
    assert not site.folder(1).exists() and paths[1].name in caplog.text


@pytest.mark.usefixtures("no_broadcast")
def test_truncated_dump_is_reported_with_shuffle_join(spark, site):
    paths = [
        site.add_dump(n, [f"aa P{i} {i} 0" for i in range(5000)]) for n in range(2)
    ]
    # Simulate corruption by truncating the file.
    paths[1].write_bytes(paths[1].read_bytes()[:-100])
    site.blacklist.write_text("aa P4999\n")
    work_list = run_report(spark, *site.locations, key(0), key(2), top_n=1)
    assert (work_list.due, work_list.unreadable) == ([hour(0)], [hour(1)])
    assert site.published(0) == ["aa P4998 4998"]


def test_long_range_is_batched_and_completed_batches_survive_failure(spark):
    completed_batches = []

    def process_batch(batch_hours):
        if len(completed_batches) == 2:
            raise ConnectionError
        completed_batches.append(batch_hours)

    hours = [hour(offset) for offset in range(3 * dumps.HOURS_PER_JOB)]
    with pytest.raises(ConnectionError):
        dumps.process_readable_hours(spark, hours, process_batch)
    assert (
        completed_batches[0] + completed_batches[1] == hours[: 2 * dumps.HOURS_PER_JOB]
    )


@pytest.mark.parametrize(
    "name", ["ou[t]", "ou{t}", "out*", "ou?", "o\\ut", "out[", "o{u t"]
)
def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path, name):
    def create_workspace(dir_name, lines):
        (tmp_path / dir_name).mkdir()
        new_workspace = ReportWorkspace(tmp_path / dir_name)
        new_workspace.add_dump(0, lines)
        new_workspace.add_dump(1, lines)
        return new_workspace

    other_workspace = create_workspace("out", ["aa Other 9"])
    workspace = create_workspace(name, ["aa A 1", "aa Banned 2"])
    other_workspace.folder(1).mkdir(parents=True)
    workspace.blacklist.write_text("aa Banned\n")
    run_report(spark, *workspace.locations, key(0))
    mtimes_before = snapshot_mtimes(workspace.output)
    work_list = run_report(spark, *workspace.locations, key(0), key(2))
    assert (work_list.skipped, work_list.due) == ([hour(0)], [hour(1)])
    assert find_changed_folders(mtimes_before, snapshot_mtimes(workspace.output)) == {
        workspace.folder(1).name
    }
    report_df = HourlyReportSink(spark, str(workspace.output)).read()
    assert_rows_equal(report_df, [(key(0), "aa", "A", 1), (key(1), "aa", "A", 1)])


def test_failed_partition_move_does_not_block_other_hours(spark, site, monkeypatch):
    def failing_move(spark, location, target, original_move=storage.move):
        if target.endswith(key(1)):
            raise PermissionError(target)
        original_move(spark, location, target)

    for offset in range(3):
        site.add_dump(offset, ["aa A 1 0"])
    with monkeypatch.context() as patch, pytest.raises(PermissionError, match=key(1)):
        patch.setattr(storage, "move", failing_move)
        run_report(spark, *site.locations, key(0), key(3))
    assert HourlyReportSink(spark, str(site.output)).finished() == {key(0), key(2)}
    assert run_report(spark, *site.locations, key(0), key(3)).due == [hour(1)]


def test_repaired_dumps_are_processed_and_rerun_is_no_op(spark, site):
    lines = [f"aa P{i} {i} 0" for i in range(500)]
    for path in [site.add_dump(offset, lines) for offset in range(3)][1:]:
        path.write_bytes(path.read_bytes()[: path.stat().st_size // 2])
    assert run_report(spark, *site.locations, key(0), key(3)).unreadable == [
        hour(1),
        hour(2),
    ]
    mtimes_before = snapshot_mtimes(site.output)
    site.add_dump(1, lines)
    site.add_dump(2, lines)
    assert run_report(spark, *site.locations, key(0), key(3)).due == [hour(1), hour(2)]
    mtimes_after = snapshot_mtimes(site.output)
    assert find_changed_folders(mtimes_before, mtimes_after) == {
        site.folder(1).name,
        site.folder(2).name,
    }
    assert run_report(spark, *site.locations, key(0), key(3)).due == []
    assert snapshot_mtimes(site.output) == mtimes_after


def test_writes_use_default_save_mode_for_committer_compatibility(
    spark, site, monkeypatch
):
    save_modes = []
    original_mode = DataFrameWriter.mode

    def mode_spy(writer, mode):
        save_modes.append(mode)
        return original_mode(writer, mode)

    monkeypatch.setattr(DataFrameWriter, "mode", mode_spy)
    site.add_dump(0, ["aa A 1 0"])
    site.add_dump(1, [])
    run_report(spark, *site.locations, key(0), key(2))
    assert set(save_modes) == {None}
