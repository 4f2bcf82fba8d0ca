"""Test the ranking, join and range operators for correctness and data skew handling."""

from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, repeat, when

from tests.support import (
    assert_rows_equal,
    create_df,
    hour,
    get_partition_sizes,
    get_physical_plan,
    reference_report,
    get_pushed_filters,
    setting,
    fetch_sql_rows,
)
from viewcrest import storage
from viewcrest.operators import sizes
from viewcrest.operators.comparison import row_differences
from viewcrest.operators.exclusion import exclude_blacklisted, flag_blacklisted
from viewcrest.operators.joins import Lookup, join_lookup
from viewcrest.operators.overlap import set_overlaps
from viewcrest.operators.periods import merge_periods
from viewcrest.operators.ranges import CHUNK_SIZE, expand_range
from viewcrest.operators.ranking import top_n_per_group
from viewcrest.plans.blacklist import report_as_of_hour
from viewcrest.plans.report import hourly_report
from viewcrest.schemas import HOURLY_VIEW_SCHEMA, PAGE_SCHEMA, TABLE_SCHEMAS
from viewcrest.sources.tables import read_views_and_blacklist

PAGES = st.tuples(
    st.sampled_from(["aa", "AA", None]), st.sampled_from(["", "x", "X", "é", None])
)
RECORDS = st.builds(
    lambda offset, page, count: (hour(offset), *page, count),
    st.integers(0, 1),
    PAGES,
    st.none() | st.integers(-1, 2),
)


@pytest.mark.usefixtures("either_join")
@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(RECORDS, max_size=60), st.lists(PAGES, max_size=6), st.integers(1, 4))
def test_report_matches_reference_on_generated_data(spark, records, blacklist, top_n):
    tables = create_df(spark, records, HOURLY_VIEW_SCHEMA), create_df(
        spark, blacklist, PAGE_SCHEMA
    )
    report = hourly_report(*tables, top_n).drop("place")
    assert_rows_equal(report, reference_report(records, blacklist, top_n))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("top_n", [1, 3])
def test_report_matches_reference_for_custom_top_n(spark, awkward_dir, top_n):
    records = [row[:4] for row in fetch_sql_rows(awkward_dir, "FROM page_views")]
    expected = reference_report(
        records, fetch_sql_rows(awkward_dir, "FROM blacklist"), top_n
    )
    report = hourly_report(*read_views_and_blacklist(spark, awkward_dir), top_n)
    assert_rows_equal(report.drop("place"), expected)


@pytest.mark.usefixtures("either_join")
def test_report_needs_no_shared_storage_with_either_join_strategy(
    spark, sample_dir, monkeypatch
):
    monkeypatch.delattr(storage, "shared_folder")
    assert not hourly_report(*read_views_and_blacklist(spark, sample_dir)).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("banned", [14, 39, 40])
def test_top_n_is_exact_when_many_top_pages_are_blacklisted(spark, banned):
    domains = ["aa", "bb", None]
    records = [
        (hour(0), domain, f"P{i}", 100 - i) for domain in domains for i in range(40)
    ]
    blacklist = [("aa", f"P{i}") for i in range(banned)]
    report = hourly_report(
        create_df(spark, records, HOURLY_VIEW_SCHEMA),
        create_df(spark, blacklist, PAGE_SCHEMA),
        2,
    )
    assert_rows_equal(report.drop("place"), reference_report(records, blacklist, 2))


@pytest.mark.usefixtures("either_join")
def test_blacklist_matches_exact_keys_and_never_nulls(spark):
    allowed_pages = [
        ("aa", "X"),
        ("aa.m", "x"),
        ("aa", "%78"),
        ("aa", None),
        (None, "x"),
        ("aa", "X"),
    ]
    df = create_df(spark, [*allowed_pages, ("aa", "x")], PAGE_SCHEMA)
    blacklist = create_df(
        spark, [("aa", "x"), ("aa", "x"), ("aa", None), (None, "x")], PAGE_SCHEMA
    )
    assert_rows_equal(exclude_blacklisted(df, blacklist), allowed_pages)
    assert_rows_equal(
        exclude_blacklisted(exclude_blacklisted(df, blacklist), blacklist),
        allowed_pages,
    )
    flagged = [(*page, False) for page in allowed_pages] + [("aa", "x", True)]
    assert_rows_equal(flag_blacklisted(df, blacklist), flagged)


def test_report_shuffles_only_top_n_candidates(spark, sample_dir):
    plan = get_physical_plan(
        hourly_report(*read_views_and_blacklist(spark, sample_dir))
    )
    records_plan = plan.partition("BroadcastExchange")[0]
    after_shuffle, before_shuffle = records_plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle
    assert "BroadcastHashJoin" in before_shuffle and "Join" not in after_shuffle
    assert "arrived_at" not in plan


@pytest.mark.usefixtures("no_broadcast")
def test_blacklist_shuffle_join_receives_only_top_n_candidates(spark, monkeypatch):
    original_join, join_input_counts = Lookup.join, []

    def count_and_join(lookup, df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_join(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "join", count_and_join)
    rows = [
        (hour(offset), "aa", f"P{i}", 500 - i) for offset in (0, 1) for i in range(500)
    ]
    records = create_df(spark, rows, HOURLY_VIEW_SCHEMA)
    blacklist = create_df(spark, [("aa", "P0")], PAGE_SCHEMA)
    edits = [(1, hour(1), "remove", "aa", "P0"), (2, hour(1), "add", "aa", "P1")]
    as_of_report = report_as_of_hour(
        records, blacklist, create_df(spark, edits, TABLE_SCHEMAS["blacklist_edits"]), 2
    )
    assert_rows_equal(
        as_of_report.drop("place"), [rows[1], rows[2], rows[500], rows[502]]
    )
    assert_rows_equal(
        hourly_report(records, blacklist, 2).drop("place"), rows[1:3] + rows[501:503]
    )
    assert join_input_counts == [8, 6]


def test_lookup_is_broadcast_only_within_size_limit(spark, sample_dir, monkeypatch):
    records, blacklist = read_views_and_blacklist(spark, sample_dir)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        assert "Broadcast" in get_physical_plan(exclude_blacklisted(records, blacklist))
        monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", 1000)
        assert "Broadcast" not in get_physical_plan(
            exclude_blacklisted(records, blacklist)
        )


def test_compressed_lookup_broadcast_uses_deduplicated_in_memory_size(
    spark, monkeypatch
):
    def materialize_blacklist(suffix):
        title = concat(repeat(lit("x"), 1000), suffix.cast("string")).alias(
            "page_title"
        )
        pages = spark.range(5000).select(lit("aa").alias("domain_code"), title)
        return storage.materialize(pages, "blacklist")

    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", 1_000_000)
    df = create_df(spark, [("aa", "x")], PAGE_SCHEMA)
    assert "Broadcast" not in get_physical_plan(
        exclude_blacklisted(df, materialize_blacklist(col("id")))
    )
    duplicates_plan = get_physical_plan(
        exclude_blacklisted(df, materialize_blacklist(col("id") % 2))
    )
    assert "HashAggregate" in duplicates_plan.partition("BroadcastExchange")[2]


@pytest.mark.parametrize(
    "value", ["struct(text)", "array(struct(text))", "binary(text)"]
)
def test_size_estimate_includes_nested_key_contents(spark, monkeypatch, value):
    texts = spark.range(100).selectExpr("repeat('x', 1000) || id AS text")
    keys = texts.selectExpr(f"{value} AS key")
    assert 100_000 < sizes.estimate_size_bytes(keys) < 110_000
    maps = texts.selectExpr(f"map(text, {value}) AS pairs")
    assert 200_000 < sizes.estimate_size_bytes(maps) < 220_000
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", 50_000)
    joined = join_lookup(keys, keys, ["key"], "left_semi")
    assert "Broadcast" not in get_physical_plan(joined) and joined.count() == 100


@pytest.mark.usefixtures("either_join")
def test_filter_is_pushed_down_through_blacklist_join(spark, sample_dir):
    allowed = exclude_blacklisted(*read_views_and_blacklist(spark, sample_dir))
    assert "GreaterThan(count_views,100)" in get_pushed_filters(
        allowed.filter("count_views > 100")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_join_key_is_split_across_partitions(spark):
    skewed_df = spark.range(0, 3200, numPartitions=32).select(
        lit("aa").alias("domain_code"), when(col("id") >= 0, "Hot").alias("page_title")
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "500"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "500"),
    ):
        allowed = exclude_blacklisted(
            skewed_df, create_df(spark, [("aa", "Other")], PAGE_SCHEMA)
        )
        partition_sizes = get_partition_sizes(allowed)
        counts_df = allowed.groupBy(*PAGE_SCHEMA.names).count()
        assert_rows_equal(counts_df, [("aa", "Hot", 3200)])
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 1600
    assert "skew=true" in get_physical_plan(counts_df)


def test_set_overlaps_handles_more_sets_than_fit_in_one_bitmask(spark):
    sets = {f"s{step}": set(range(0, 1000, step)) for step in range(1, 150)} | {
        "alone": {-1}
    }
    members = [
        (name, element) for name, elements in sets.items() for element in elements
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]
    df = create_df(spark, members, "name string, element long")
    assert_rows_equal(set_overlaps(df, "name", "element"), expected)


def test_top_n_above_window_group_limit_threshold_still_prunes_per_task(spark):
    df = spark.range(0, 9000, numPartitions=4).withColumn("group", col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [desc("id")], 1001)
    assert "_slice" in get_physical_plan(top_df)
    assert_rows_equal(
        top_df, [(8999 - i, (8999 - i) % 2, i // 2 + 1) for i in range(2002)]
    )


def test_top_n_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="at least one place"):
        top_n_per_group(spark.range(1), ["id"], [col("id")], 0)


def test_long_range_is_expanded_across_partitions(spark):
    stop = 20 * CHUNK_SIZE + 1
    ranges = create_df(
        spark, [(-3, stop), (5, 5), (9, 2), (None, 4)], "start long, stop long"
    )
    numbers = expand_range(ranges, col("start"), col("stop"), "number")
    assert_rows_equal(
        numbers.select("number"), [(number,) for number in range(-3, stop)]
    )
    assert max(get_partition_sizes(numbers)) < stop / 2


def test_merge_periods_handles_nested_intervals(spark):
    intervals = [
        ("a", hour(a), hour(b))
        for a, b in [(0, 10), (2, 3), (12, 12), (15, 15), (0, 10)]
    ]
    df = create_df(
        spark,
        intervals,
        "key string, first_hour timestamp_ntz, last_hour timestamp_ntz",
    )
    periods = merge_periods(df, ["key"], 2, F.count("*"))
    assert_rows_equal(
        periods, [("a", hour(0), hour(12), 4), ("a", hour(15), hour(15), 1)]
    )


def test_row_differences_counts_duplicates_and_is_null_safe(spark):
    left_df = create_df(
        spark, [("a", None), ("a", None), (None, None), ("b", "x")], PAGE_SCHEMA
    )
    right_df = create_df(spark, [("a", None), (None, None), ("c", "x")], PAGE_SCHEMA)
    expected = [("a", None, 2, 1), ("b", "x", 1, 0), ("c", "x", 0, 1)]
    assert_rows_equal(row_differences(left_df, right_df), expected)
    assert row_differences(left_df, left_df).isEmpty()
