"""Tests for streaming queries across micro-batches, including checkpoint recovery and batch replay."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    find_changed_folders,
    snapshot_mtimes,
    create_df,
    hour,
    key,
)
from viewcrest.queries import streams
from viewcrest.schemas import INGESTED_VIEW_SCHEMA, PAGE_SCHEMA, VIEW_COLUMNS
from viewcrest.sources.tables import read_table, stream_table
from viewcrest.streaming import feeds, totals
from viewcrest.streaming.report import start_report_stream


class FileStreamSource:
    """File-based page view source where each added file becomes one micro-batch."""

    def __init__(self, spark, root):
        self.folder = root / "page_views.parquet"
        self.folder.mkdir()
        self.output = str(root / "output")
        self.records = stream_table(spark, str(root), "page_views", files_per_batch=1)

    def add(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            create_arrow_table(rows, INGESTED_VIEW_SCHEMA),
            self.folder / f"{file_index}.parquet",
        )

    def run_with_a_stop(self, start_query):
        """Stream the edge-case rows in random order, restarting once with an uncommitted batch."""
        rows = build_edge_case_tables()["page_views"]
        Random(1).shuffle(rows)
        self.add(rows[0::3])
        self.add(rows[1::3])
        start_query().awaitTermination()
        delete_last_commit(self.output)
        self.add(rows[2::3])
        start_query().awaitTermination()


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def blacklist(spark, awkward_dir):
    return read_table(spark, awkward_dir, "blacklist")


def test_domain_totals_resume_from_checkpoint(spark, feed, awkward_dir):
    table = totals.get_domain_totals_table(spark, feed.output)
    feed.run_with_a_stop(lambda: totals.start_domain_totals(feed.records, table))
    sql = streams.STREAM_DOMAIN_HOURLY_TOTALS_SQL
    assert_matches_sql(table.read().drop(table.partition_by), awkward_dir, sql)


def test_leaderboard_resumes_from_checkpoint(spark, feed, blacklist, awkward_dir):
    table = totals.get_leaderboard_table(spark, feed.output)
    feed.run_with_a_stop(
        lambda: totals.start_leaderboard(feed.records, blacklist, table)
    )
    sql = streams.STREAM_RUNNING_TOP_PAGES_SQL
    assert_matches_sql(table.read().drop(table.partition_by), awkward_dir, sql)


def test_busy_periods_resume_from_checkpoint(spark, feed, blacklist, awkward_dir):
    table = totals.get_busy_periods_table(spark, feed.output)
    feed.run_with_a_stop(
        lambda: totals.start_busy_periods(feed.records, blacklist, table)
    )
    sql = streams.STREAM_BUSY_PAGE_PERIODS_SQL
    assert_matches_sql(table.read(), awkward_dir, sql)


def test_deduplication_resumes_from_checkpoint(spark, feed, awkward_dir):
    table = feeds.get_deduplicated_table(spark, feed.output)
    feed.run_with_a_stop(lambda: feeds.start_deduplication(feed.records, table))
    sql = streams.STREAM_DEDUPLICATED_VIEWS_SQL
    assert_matches_sql(table.read().select(*VIEW_COLUMNS), awkward_dir, sql)


def test_routing_resumes_from_checkpoint_and_preserves_all_records(
    spark, feed, blacklist, awkward_dir
):
    feed.run_with_a_stop(
        lambda: feeds.start_routing(feed.records, blacklist, feed.output)
    )
    routed_df = feeds.read_routed(spark, feed.output)
    assert_rows_equal(routed_df.drop("route"), build_edge_case_tables()["page_views"])
    assert_matches_sql(
        feeds.aggregate_by_route(routed_df),
        awkward_dir,
        streams.STREAM_RECORD_ROUTING_SQL,
    )
    assert len(list(Path(feed.output).glob("route=*"))) == 4


def test_leaderboard_counts_views_accumulated_outside_top_n(spark, feed):
    table = totals.get_leaderboard_table(spark, feed.output)
    batches = [
        ({"Steady": 3, "Flash": 5}, ("Flash", 5)),
        ({"Steady": 3}, ("Steady", 6)),
    ]
    for views_by_title, expected_top_page in batches:
        feed.add(
            [
                (hour(0), "aa", title, count, hour(1))
                for title, count in views_by_title.items()
            ]
        )
        query = totals.start_leaderboard(
            feed.records, create_df(spark, [], PAGE_SCHEMA), table, top_n=1
        )
        query.awaitTermination()
        assert_rows_equal(
            table.read().select("page_title", "views"), [expected_top_page]
        )


def test_late_record_merges_two_busy_periods(spark, feed):
    table = totals.get_busy_periods_table(spark, feed.output)
    for offsets, periods in [((0, 4), [(0, 0), (4, 4)]), ((2,), [(0, 4)])]:
        feed.add([(hour(offset), "aa", "A", 50, hour(999)) for offset in offsets])
        totals.start_busy_periods(
            feed.records, create_df(spark, [], PAGE_SCHEMA), table
        ).awaitTermination()
        expected = [(hour(first), hour(last)) for first, last in periods]
        assert_rows_equal(table.read().select("first_hour", "last_hour"), expected)


def test_starting_stream_does_not_modify_session_conf(spark, feed):
    conf_before = spark.conf.getAll
    table = totals.get_domain_totals_table(spark, feed.output)
    totals.start_domain_totals(feed.records, table).awaitTermination()
    assert spark.conf.getAll == conf_before


def test_report_stream_handles_out_of_order_dumps_across_restarts(spark, site):
    site.add_dump(5, ["aa Late_hour 1 0"])
    site.add_dump(6, ["aa Unfinished 1 0"], suffix=".tmp")
    start_report_stream(spark, *site.locations).awaitTermination()
    mtimes_before = snapshot_mtimes(site.output)

    site.add_dump(0, ["bb B 1 0", "aa A 1 0", "aa C 2 0"])
    site.add_dump(1, [])
    start_report_stream(spark, *site.locations, files_per_batch=1).awaitTermination()
    delete_last_commit(site.output)
    start_report_stream(spark, *site.locations).awaitTermination()

    changed_partitions = find_changed_folders(
        mtimes_before, snapshot_mtimes(site.output)
    )
    assert changed_partitions == {site.folder(0).name, site.folder(1).name}
    assert site.published(0) == ["aa C 2", "aa A 1", "bb B 1"]
    assert (site.published(1), site.published(5)) == ([], ["aa Late_hour 1"])
    assert not site.folder(6).exists()


def test_misplaced_or_corrupt_dump_does_not_affect_other_hours(spark, site):
    dump_path = site.add_dump(0, ["aa Right 1 0"])
    start_report_stream(spark, *site.locations).awaitTermination()
    mtimes_before = snapshot_mtimes(site.output)
    next_dump_bytes = site.add_dump(1, ["aa Next 1 0"]).read_bytes()
    for subdir in ("backup", "2024/2024-01", f"backup/2024/{dump_path.parent.name}"):
        (site.source / subdir).mkdir(parents=True)
        (site.source / subdir / dump_path.name).write_bytes(next_dump_bytes)
    # Simulate corruption by truncating the file.
    site.add_dump(2, []).write_bytes(next_dump_bytes[:-12])
    start_report_stream(spark, *site.locations).awaitTermination()
    assert find_changed_folders(mtimes_before, snapshot_mtimes(site.output)) == {
        site.folder(1).name
    }


def test_deduplicating_late_record_reads_only_its_partition(spark, feed):
    table = feeds.get_deduplicated_table(spark, feed.output)
    feed.add([(hour(offset), "aa", "A", 1, hour(2)) for offset in (0, 1)])
    feeds.start_deduplication(feed.records, table).awaitTermination()
    for path in Path(feed.output, f"datetime={key(1)}").glob("part-*"):
        path.write_text("made unreadable for the test")
    feed.add([(hour(0), "aa", title, 1, hour(99)) for title in "AB"])
    feeds.start_deduplication(feed.records, table).awaitTermination()
    assert_rows_equal(table.read([key(0)]).select("page_title"), [("A",), ("B",)])


@pytest.mark.usefixtures("either_join")
def test_deduplication_scans_first_batch_once_and_later_batches_twice(spark, feed):
    views = [
        ("aa", "A", 1),
        ("aa", "A", 1),
        ("aa", "A", 2),
        ("aa", "", None),
        (None, None, None),
    ]
    batches = [
        [(hour(offset), *view, hour(9)) for offset in offsets for view in views]
        for offsets in [(), (0, 2, 2.5), (0, 1, 2, 2.5, 3), (4,)]
    ]
    table = feeds.get_deduplicated_table(spark, feed.output)
    input_row_counts = []
    for rows in batches:
        feed.add(rows)
        query = feeds.start_deduplication(feed.records, table)
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert_rows_equal(
        table.read().select(*VIEW_COLUMNS),
        {row[:4] for rows in batches for row in rows},
    )
    assert input_row_counts == [
        len(rows) * num_scans for rows, num_scans in zip(batches, (1, 1, 2, 2))
    ]


def test_stored_record_with_null_hour_does_not_break_deduplication(spark, feed):
    rows = [(hour(0), "aa", "A", 1, hour(9)), (None, "aa", "A", 1, hour(9))]
    table = feeds.get_deduplicated_table(spark, feed.output)
    for batch in (rows * 2, rows[:1]):
        feed.add(batch)
        feeds.start_deduplication(feed.records, table).awaitTermination()
    assert_rows_equal(table.read([key(0)]).select(*VIEW_COLUMNS), [rows[0][:4]])
