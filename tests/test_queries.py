"""Validate each query against its reference SQL on sample, edge-case and empty tables."""

import inspect
import shutil

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from viewcrest import storage
from viewcrest.queries import build_query_catalog
from viewcrest.queries.report import REPORT_ROWS_SQL

QUERIES = build_query_catalog()
REFERENCE_SQL = {"report_single_sql": REPORT_ROWS_SQL} | {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, REFERENCE_SQL[name])
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("either_join", "scans"),
    [("broadcast", 2), ("shuffle", 1)],
    indirect=["either_join"],
)
def test_stage_totals_reuse_page_view_scans(spark, awkward_dir, either_join, scans):
    totals_df = QUERIES["report_stage_totals"](spark, awkward_dir)
    totals_df.collect()
    final_plan = get_physical_plan(totals_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [view_hour") == scans


@pytest.mark.parametrize(
    "name",
    [
        "report_refresh_after_blacklist_edits",
        "sorted_views_export",
        "stream_record_routing",
    ],
)
def test_query_handles_glob_characters_in_paths(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "data[1]"))
    monkeypatch.setattr(
        storage, "shared_folder", lambda _: str(tmp_path / "shared{a,b}*")
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), awkward_dir, REFERENCE_SQL[name])
