"""Test batch merges into stored tables: idempotency, late-arriving data and failure recovery."""

from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    find_changed_folders,
    track_row_evaluations,
    snapshot_mtimes,
    create_df,
    hour,
    key,
    get_physical_plan,
    reference_report,
    get_pushed_filters,
    rows_scanned,
    write_tables,
)
from viewcrest import storage
from viewcrest.jobs import daily_merges
from viewcrest.jobs.arrivals import BatchMismatchError, find_pending_batches
from viewcrest.jobs.blacklist_table import (
    get_blacklist_table,
    read_current_blacklist,
    split_edits_into_batches,
    merge_edits,
    seed_blacklist,
)
from viewcrest.jobs.daily_merges import merge_page_totals
from viewcrest.schemas import INGESTED_VIEW_SCHEMA, PAGE_SCHEMA, TABLE_SCHEMAS
from viewcrest.sinks import layers
from viewcrest.sinks.partitions import staged_partitions
from viewcrest.sinks.table import IncompleteWriteError
from viewcrest.sources.tables import read_table

FIRST_DAY_RECORDS = [
    (hour(0), "aa", "A", 5, hour(1)),
    (hour(-1), "aa", "B", 1, hour(0)),
]
SECOND_DAY_RECORDS = [
    (hour(0), "aa", "A", 7, hour(5)),
    (hour(4), "aa", "C", 2, hour(5)),
]
EXPECTED_TOTALS = [("A", 12, 2), ("B", 1, 1), ("C", 2, 1)]


@pytest.fixture
def totals(spark, tmp_path):
    table = daily_merges.get_page_totals_table(spark, str(tmp_path / "totals"))
    assert merge_page_totals(
        table, create_df(spark, FIRST_DAY_RECORDS, INGESTED_VIEW_SCHEMA)
    ) == ["2024-02-29"]
    return table


def assert_totals(table, expected):
    assert_rows_equal(
        table.read().select("page_title", "total_views", "row_count"), expected
    )


def test_merge_is_incremental_and_idempotent(spark, totals):
    both_days = create_df(
        spark, FIRST_DAY_RECORDS + SECOND_DAY_RECORDS, INGESTED_VIEW_SCHEMA
    )
    assert merge_page_totals(totals, both_days) == ["2024-03-01"]
    before = snapshot_mtimes(totals.location)
    assert merge_page_totals(totals, both_days) == []
    merge_page_totals(
        totals, create_df(spark, FIRST_DAY_RECORDS, INGESTED_VIEW_SCHEMA), "2024-02-29"
    )
    assert snapshot_mtimes(totals.location) == before
    assert_totals(totals, EXPECTED_TOTALS)


def test_late_row_for_merged_day_is_rejected_until_merged_as_separate_batch(
    spark, totals
):
    late_row = (hour(0), "aa", "B", 10, hour(1))
    full_df = create_df(
        spark, [*FIRST_DAY_RECORDS, late_row, *SECOND_DAY_RECORDS], INGESTED_VIEW_SCHEMA
    )
    late_df = create_df(spark, [late_row], INGESTED_VIEW_SCHEMA)
    null_arrival_df = create_df(spark, [(*late_row[:4], None)], INGESTED_VIEW_SCHEMA)
    for args in [(full_df,), (late_df,), (late_df, "2024-02-29"), (null_arrival_df,)]:
        with pytest.raises(BatchMismatchError):
            merge_page_totals(totals, *args)
    merge_page_totals(totals, late_df, "2024-02-29.late")
    assert merge_page_totals(totals, full_df) == ["2024-03-01"]
    assert_totals(totals, [("A", 12, 2), ("B", 11, 2), ("C", 2, 1)])


def test_daily_batch_range_filter_is_pushed_down(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"page_views": FIRST_DAY_RECORDS + SECOND_DAY_RECORDS}
    )
    [(_, batch_df)] = find_pending_batches(
        read_table(spark, data_dir, "page_views"), {"2024-02-29": 2}
    )
    assert "GreaterThanOrEqual(arrived_at,2024-03-01T00:00)" in get_pushed_filters(
        batch_df
    )
    assert "LessThan(arrived_at,2024-03-02T00:00)" in get_pushed_filters(batch_df)


def create_file_backed_records(spark, root, rows_by_file):
    table_dir = root / "page_views.parquet"
    table_dir.mkdir(parents=True)
    for name, rows in rows_by_file.items():
        pq.write_table(
            create_arrow_table(rows, INGESTED_VIEW_SCHEMA),
            table_dir / f"{name}.parquet",
        )
    return read_table(spark, str(root), "page_views")


def edge_case_day_records(day):
    """Return six records for one arrival day, with a duplicate and a null in each optional column."""
    views = [("aa", "A", day)] * 2 + [("aa", "B", None), ("aa", "", 1)]
    views += [(None, "A", 2), ("aa", None, 3)]
    return [(hour(0), *view, hour(24 * day)) for view in views]


@pytest.mark.parametrize("derive", [lambda df: df, lambda df: df.distinct()])
def test_daily_batches_are_complete_regardless_of_file_layout(spark, tmp_path, derive):
    rows_by_file = {
        "a b": [FIRST_DAY_RECORDS[0], SECOND_DAY_RECORDS[0]],
        "c%20+[1]": FIRST_DAY_RECORDS[1:],
        "d#?": SECOND_DAY_RECORDS[1:],
        "empty": [],
    }
    batches = find_pending_batches(
        derive(create_file_backed_records(spark, tmp_path / "x y[1]", rows_by_file)), {}
    )
    for (batch, batch_df), expected in zip(
        batches, [FIRST_DAY_RECORDS, SECOND_DAY_RECORDS], strict=True
    ):
        assert batch.n_records == len(expected)
        assert_rows_equal(batch_df, expected)
    assert_rows_equal(
        batches.together,
        [(*row, str(row[4].date())) for row in FIRST_DAY_RECORDS + SECOND_DAY_RECORDS],
    )


def test_initial_merge_rejects_null_arrival_time(spark, tmp_path):
    records = create_file_backed_records(
        spark, tmp_path, {"a": [*FIRST_DAY_RECORDS, (hour(0), "aa", "A", 1, None)]}
    )
    with pytest.raises(
        BatchMismatchError, match="1 records for a missing time of arrival"
    ):
        find_pending_batches(records, {})


def test_multi_day_upsert_scans_each_record_three_times(spark, tmp_path):
    records = create_file_backed_records(
        spark, tmp_path, {day: edge_case_day_records(day) for day in range(4)}
    )
    table = daily_merges.get_latest_records_table(spark, str(tmp_path / "latest"))
    quarantine = daily_merges.get_null_key_records_table(
        spark, str(tmp_path / "keyless")
    )
    with rows_scanned(spark, tmp_path / "page_views.parquet") as scans:
        daily_merges.merge_latest_records(table, records, quarantine=quarantine)
    assert sum(scans) == 3 * records.count()
    latest = [("A", 3, hour(72), 8), ("B", None, hour(72), 4), ("", 1, hour(72), 4)]
    assert_rows_equal(table.read(), [(hour(0), "aa", *row) for row in latest])


def test_null_key_records_are_quarantined_once_and_only_before_cutoff(
    spark, tmp_path, monkeypatch
):
    rows = [row for day in range(4) for row in edge_case_day_records(day)]
    records = create_file_backed_records(spark, tmp_path, {"all": rows})
    table = daily_merges.get_latest_records_table(spark, str(tmp_path / "latest"))
    quarantine = daily_merges.get_null_key_records_table(
        spark, str(tmp_path / "keyless")
    )
    merge = partial(
        daily_merges.merge_latest_records, table, records, quarantine=quarantine
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_storage_failure(patch, "touch", 3)
        merge(before=hour(72).date())
    assert merge(before=hour(72).date()) == ["2024-03-01", "2024-03-02"]
    before = snapshot_mtimes(tmp_path)
    assert merge(before=hour(72).date()) == []
    assert snapshot_mtimes(tmp_path) == before
    null_key_rows = [row for row in rows if None in row[1:3] and row[4] < hour(72)]
    assert_rows_equal(
        quarantine.read(), [(*row, str(row[4].date())) for row in null_key_rows]
    )


def test_small_batch_writes_only_its_own_rows(spark, totals):
    rows = [(hour(0), "aa", f"P{i}", 1, hour(1)) for i in range(5000)]
    merge_page_totals(totals, create_df(spark, rows, INGESTED_VIEW_SCHEMA), "large")
    before = snapshot_mtimes(totals.location)
    merge_page_totals(
        totals, create_df(spark, rows[::50], INGESTED_VIEW_SCHEMA), "small"
    )
    [written_dir] = find_changed_folders(before, snapshot_mtimes(totals.location))
    assert spark.read.parquet(f"{totals.location}/{written_dir}").count() == 100
    assert totals.read().filter("row_count = 2").count() == 100
    assert not any(Path(totals.location, "_pending").iterdir())


def test_accumulated_layers_are_compacted(spark, totals, monkeypatch):
    monkeypatch.setattr(layers, "FAN_IN", 3)
    for i in range(2, 11):
        merge_page_totals(
            totals,
            create_df(spark, FIRST_DAY_RECORDS, INGESTED_VIEW_SCHEMA),
            f"copy-{i}",
        )
    assert_totals(totals, [("A", 50, 10), ("B", 10, 10)])
    assert spark.read.parquet(totals.location).count() == 4


def inject_storage_failure(patch, func_name, fail_on_call):
    """Patch a storage function to raise ConnectionError on call number `fail_on_call` (1-based)."""
    original = getattr(storage, func_name)
    call_counter = iter(range(1, 100))

    def fail_on_nth_call(*args):
        if next(call_counter) == fail_on_call:
            raise ConnectionError
        original(*args)

    patch.setattr(storage, func_name, fail_on_nth_call)


FAILURE_POINTS = {
    "before the mark": ("touch", 1),
    "before any move": ("move_each", 1),
    "after setting aside": ("move", 1),
    "before moving in": ("move_each", 2),
    "before the receipt": ("move", 2),
}


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_interrupted_merge_causes_no_partial_reads_data_loss_or_duplicates(
    spark, totals, monkeypatch, stop
):
    monkeypatch.setattr(layers, "FAN_IN", 2)
    second_day = create_df(spark, SECOND_DAY_RECORDS, INGESTED_VIEW_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_storage_failure(patch, *FAILURE_POINTS[stop])
        merge_page_totals(totals, second_day)
    if stop == "before the mark":
        assert_totals(totals, [("A", 5, 1), ("B", 1, 1)])
    else:
        with pytest.raises(IncompleteWriteError):
            totals.read()
    another_batch = create_df(
        spark, [(hour(0), "aa", "A", 100, hour(50))], INGESTED_VIEW_SCHEMA
    )
    merge_page_totals(totals, another_batch, "x")
    merge_page_totals(totals, second_day)
    assert_totals(totals, [("A", 112, 3), *EXPECTED_TOTALS[1:]])


def test_failures_in_first_batch_and_its_recovery_do_not_double_count(
    spark, tmp_path, monkeypatch
):
    table = daily_merges.get_page_totals_table(spark, str(tmp_path / "totals"))
    both_days = create_df(
        spark, FIRST_DAY_RECORDS + SECOND_DAY_RECORDS, INGESTED_VIEW_SCHEMA
    )
    for commit_move_call in (2, 1):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            inject_storage_failure(patch, "move", commit_move_call)
            merge_page_totals(table, both_days)
    assert merge_page_totals(table, both_days) == ["2024-03-01"]
    assert_totals(table, EXPECTED_TOTALS)


def test_recovery_completes_partially_moved_partition(spark, tmp_path, monkeypatch):
    table = daily_merges.get_null_key_records_table(spark, str(tmp_path))
    df = create_df(
        spark, FIRST_DAY_RECORDS + SECOND_DAY_RECORDS, INGESTED_VIEW_SCHEMA
    ).selectExpr("*", "'x' AS batch_id")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_storage_failure(patch, *FAILURE_POINTS["before moving in"])
        table.replace(df.repartitionByRange(3, "count_views"), rebalance=False)
    moved, copied, _ = tmp_path.glob("_pending/*/rows/*/part-*")
    (tmp_path / "batch_id=x").mkdir()
    moved.rename(tmp_path / "batch_id=x" / moved.name)
    (tmp_path / "batch_id=x" / copied.name).write_bytes(copied.read_bytes())
    table.recover()
    assert_rows_equal(
        table.read().drop("batch_id"), FIRST_DAY_RECORDS + SECOND_DAY_RECORDS
    )


def test_recovering_interrupted_merge_does_not_revert_later_overwrite(
    spark, tmp_path, monkeypatch
):
    table = daily_merges.get_running_report_table(spark, str(tmp_path / "report"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_storage_failure(patch, *FAILURE_POINTS["before any move"])
        table.merge(
            create_df(spark, FIRST_DAY_RECORDS, INGESTED_VIEW_SCHEMA), lambda df: df
        )
    table.replace(create_df(spark, SECOND_DAY_RECORDS[:1], INGESTED_VIEW_SCHEMA))
    table.recover()
    assert_rows_equal(
        table.read().drop("datetime"), [FIRST_DAY_RECORDS[1], SECOND_DAY_RECORDS[0]]
    )


@pytest.mark.parametrize("name", ["t[1]", "t{a,b}", "t*", "t?"])
def test_glob_characters_in_table_location_are_treated_literally(spark, tmp_path, name):
    sibling_table = daily_merges.get_page_totals_table(spark, str(tmp_path / "t1"))
    merge_page_totals(
        sibling_table,
        create_df(spark, [(hour(0), "aa", "A", 90, hour(1))], INGESTED_VIEW_SCHEMA),
    )
    table = daily_merges.get_page_totals_table(spark, str(tmp_path / name))
    two_days = [(hour(0), "aa", "A", 5, hour(1)), (hour(3), "aa", "A", 7, hour(4))]
    assert (
        len(merge_page_totals(table, create_df(spark, two_days, INGESTED_VIEW_SCHEMA)))
        == 2
    )
    assert (
        merge_page_totals(table, create_df(spark, two_days, INGESTED_VIEW_SCHEMA)) == []
    )
    assert_rows_equal(table.read(), [("aa", "A", 12, 2, hour(0), hour(3), 7)])


def test_rejects_path_traversal_in_batch_id(spark, totals):
    with pytest.raises(ValueError, match="batch id"):
        merge_page_totals(
            totals,
            create_df(spark, SECOND_DAY_RECORDS, INGESTED_VIEW_SCHEMA),
            "../elsewhere",
        )


def test_late_rows_evict_stored_rows_only_in_their_hour_partition(spark, tmp_path):
    table = daily_merges.get_running_report_table(spark, str(tmp_path / "report"))
    merge = partial(
        daily_merges.merge_report_rows,
        blacklist=create_df(spark, [], PAGE_SCHEMA),
        top_n=2,
    )
    tied_row = (hour(0), "aa", "A", 5, hour(6))
    evicted_row = (hour(0), "aa", "Out", 1, hour(1))
    merge(
        table,
        create_df(spark, [*FIRST_DAY_RECORDS, evicted_row], INGESTED_VIEW_SCHEMA),
        "one",
    )
    before = snapshot_mtimes(table.location)
    for _ in range(2):
        merge(
            table,
            create_df(spark, [*SECOND_DAY_RECORDS, tied_row], INGESTED_VIEW_SCHEMA),
            "two",
        )
    changed = find_changed_folders(before, snapshot_mtimes(table.location))
    assert changed == {f"datetime={key(0)}", f"datetime={key(4)}"}
    assert_rows_equal(
        table.read().drop("datetime"), FIRST_DAY_RECORDS + SECOND_DAY_RECORDS
    )


@pytest.mark.usefixtures("either_join")
def test_multi_day_report_merge_evaluates_blacklist_once(spark, tmp_path):
    rows_by_day = {day: edge_case_day_records(day) for day in range(3)}
    blacklist_rows = [("aa", ""), ("aa", ""), (None, "A"), ("aa", None)]
    blacklist, evaluation_count = track_row_evaluations(
        create_df(spark, blacklist_rows, PAGE_SCHEMA)
    )
    table = daily_merges.get_running_report_table(spark, str(tmp_path / "report"))
    records = create_file_backed_records(spark, tmp_path, rows_by_day)
    daily_merges.merge_report_rows(table, records, blacklist=blacklist, top_n=10)
    assert evaluation_count.value == len(blacklist_rows)
    rows = [row for day_rows in rows_by_day.values() for row in day_rows]
    assert_rows_equal(
        table.read().drop("datetime"), reference_report(rows, blacklist_rows, top_n=10)
    )


def test_stored_report_rows_are_shuffled_and_sorted_once(spark, tmp_path, monkeypatch):
    plans = []

    def capture_plan_and_stage(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return staged_partitions(df, *args, **kwargs)

    monkeypatch.setattr(
        "viewcrest.sinks.table.staged_partitions", capture_plan_and_stage
    )
    half_hour_row = (hour(0.5), "aa", "A", 1, hour(5))
    views = [*FIRST_DAY_RECORDS, *SECOND_DAY_RECORDS, half_hour_row]
    rows = [
        (view[0], domain, *view[2:]) for view in views for domain in (*"abcdef", None)
    ]
    table = daily_merges.get_running_report_table(spark, str(tmp_path))
    records = create_df(spark, rows, INGESTED_VIEW_SCHEMA)
    blacklist = create_df(spark, [], PAGE_SCHEMA)
    daily_merges.merge_report_rows(table, records, blacklist=blacklist, top_n=1)
    post_union_plan, _ = plans[-1].split("Union")
    assert post_union_plan.count("Exchange") == post_union_plan.count("Sort [") == 1
    assert len(list(tmp_path.glob("datetime=*/part-*"))) == len(table.partitions())
    assert_rows_equal(
        table.read().drop("datetime"), reference_report(rows, [], top_n=1)
    )


def test_upsert_keeps_latest_record_when_batches_arrive_out_of_order(spark, tmp_path):
    table = daily_merges.get_latest_records_table(spark, str(tmp_path / "latest"))
    quarantine = daily_merges.get_null_key_records_table(
        spark, str(tmp_path / "keyless")
    )
    null_key_rows = [(hour(0), None, "A", 1, hour(9))] * 2
    batches = {
        "late": [(hour(0), "aa", "A", None, hour(9)), *null_key_rows],
        "early": [(hour(0), "aa", "A", 5, hour(1))] * 2,
    }
    for batch_id in ("late", "early", "late"):
        batch = create_df(spark, batches[batch_id], INGESTED_VIEW_SCHEMA)
        daily_merges.merge_latest_records(table, batch, batch_id, quarantine=quarantine)
    assert_rows_equal(table.read(), [(hour(0), "aa", "A", None, hour(9), 3)])
    assert_rows_equal(quarantine.read().drop("batch_id"), null_key_rows)


def test_latest_records_store_title_once_per_page_not_per_hour(spark, tmp_path):
    # Synthetic titles that are long and dissimilar to each other.
    titles = [
        "".join(sha256(f"{page}/{part}".encode()).hexdigest() for part in range(16))
        for page in range(2000)
    ]
    rows = [
        (hour(offset), "aa", title, 1, hour(9))
        for offset in range(8)
        for title in titles
    ]
    table = daily_merges.get_latest_records_table(spark, str(tmp_path / "latest"))
    quarantine = daily_merges.get_null_key_records_table(
        spark, str(tmp_path / "keyless")
    )
    batch = create_df(spark, rows, INGESTED_VIEW_SCHEMA)
    daily_merges.merge_latest_records(table, batch, quarantine=quarantine)
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("latest/layer=*/part-*")
    )
    assert stored_bytes < sum(map(len, titles))
    assert_rows_equal(table.read(), [(*row, 1) for row in rows])
    title_partitions = (
        table.read().selectExpr("page_title", "spark_partition_id()").collect()
    )
    assert len(set(title_partitions)) == len(titles)


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_late_arriving_edit_does_not_override_newer_edit(spark, tmp_path, order):
    batches = {
        "old": [
            (8, hour(0), "add", "aa", "Freed"),
            (9, hour(0), "remove", "aa", "Caught"),
        ],
        "new": [
            (1, hour(1), "remove", "aa", "Freed"),
            (2, hour(1), "add", "aa", "Caught"),
        ],
    }
    table = get_blacklist_table(spark, str(tmp_path / "blacklist"))
    seed_blacklist(
        table,
        create_df(spark, [("aa", "Freed"), ("aa", "Kept"), ("aa", None)], PAGE_SCHEMA),
    )
    for name in (*order, order[0]):
        merge_edits(
            table, create_df(spark, batches[name], TABLE_SCHEMAS["blacklist_edits"])
        )
    assert_rows_equal(
        read_current_blacklist(table), [("aa", "Kept", None), ("aa", "Caught", 2)]
    )


def test_edit_batches_cover_all_edits_in_order(spark):
    ids = [-(2**63), -1, 5, 2**63 - 1]
    edits = create_df(spark, [(edit_id,) for edit_id in ids], "edit_id long")
    batches = [
        [row.edit_id for row in batch.collect()]
        for batch in split_edits_into_batches(edits, 3)
    ]
    assert batches == [ids[:1], ids[1:3], ids[3:]]
