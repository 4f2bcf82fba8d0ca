"""Test the CLI end to end: argument parsing, output files and exit codes."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    hour,
    key,
    fetch_sql_rows,
    write_tables,
)
from viewcrest.cli import build_parser, main
from viewcrest.cli.common import EXIT_INCOMPLETE
from viewcrest.queries.report import REPORT_ROWS_SQL, TOP_ROWS_PER_DOMAIN_SQL

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def environment(site, tmp_path):
    """Add a dump for the first hour only and return an `@file` argument with the workspace paths."""
    site.add_dump(0, ["aa A 2 0", "aa B 1 0", "aa"])
    source, blacklist, output = site.locations
    path = tmp_path / "site.args"
    path.write_text(f"--source={source}\n--blacklist={blacklist}\n--output={output}\n")
    return f"@{path}"


@pytest.fixture
def tables(tmp_path):
    """Write two page view records that arrived on different days and return the input and table options."""
    rows = {
        "page_views": [
            (hour(0), "aa", "A", 60, hour(1)),
            (hour(0), "aa", "B", 70, hour(5)),
        ],
        "restated_views": [(hour(1), "aa", "C", 3, hour(9))],
        "blacklist_edits": [(1, hour(9), "add", "aa", "B")],
    }
    return ["--data", write_tables(tmp_path, rows), "--table", str(tmp_path / "table")]


def read_titles(spark, location):
    return sorted(row.page_title for row in spark.read.parquet(location).collect())


def test_report_publishes_and_fails_only_on_missing_hour(site, environment):
    assert main(["report", environment, "-s", key(0), "--top", "1"]) == 0
    assert site.published(0) == ["aa A 2"]
    assert main(["report", environment, "-s", key(0), "-e", key(2)]) == EXIT_INCOMPLETE
    assert (
        main(["report", environment, "-s", key(1), "--stop-at-missing"])
        == EXIT_INCOMPLETE
    )


def test_quality_gate_fails_run_unless_threshold_is_raised(site, environment, tmp_path):
    args = [
        "gated-report",
        environment,
        "-s",
        key(0),
        "--audit",
        str(tmp_path / "audit"),
    ]
    assert main(args) == EXIT_INCOMPLETE
    assert main([*args, "--max-invalid-share", "0.5"]) == 0
    assert site.published(0) == ["aa A 2", "aa B 1"]


def test_backfill_prints_summary(environment, capsys):
    assert main(["backfill", environment, "-s", key(0), "-e", key(1)]) == 0
    assert f"{key(0)}\tdone\t3\t0\t3\t3" in capsys.readouterr().out


def test_follow_exits_when_caught_up(site, environment):
    assert main(["follow", environment]) == 0
    assert len(site.published(0)) == 3


def test_land_ingests_fetched_dumps(spark, site, tmp_path):
    site.add_dump(0, ["aa A 2 0"])
    source_args = ["--source", str(tmp_path / "copy"), "-s", key(0), "-e", key(1)]
    assert main(["fetch", "--origin", site.source.as_uri(), *source_args]) == 0
    assert main(["land", "--table", str(site.output), *source_args]) == 0
    assert read_titles(spark, str(site.output)) == ["A"]


def test_stored_report_can_be_updated_queried_and_compared(spark, tables, tmp_path):
    table_path = tables[-1]
    baseline_path = str(tmp_path / "first")
    lookup_path = str(tmp_path / "listed")
    compare_args = ["compare", "--production", baseline_path, "--staging", table_path]
    assert (
        main(["store-report", *tables])
        == main(["store-report", *tables[:-1], baseline_path])
        == 0
    )
    assert main(compare_args) == 0
    assert main(["refresh-report", *tables]) == main(["restate-report", *tables]) == 0
    assert read_titles(spark, table_path) == ["A", "C"]
    assert main(compare_args) == EXIT_INCOMPLETE
    assert (
        main(
            [
                "lookup",
                "--table",
                table_path,
                "-s",
                key(1),
                "-e",
                key(2),
                "--output",
                lookup_path,
            ]
        )
        == 0
    )
    assert read_titles(spark, lookup_path) == ["C"]


def test_refresh_applies_new_blacklist_edits_and_preserves_restated_hours(
    spark, tables, tmp_path
):
    rows = {
        name: fetch_sql_rows(tmp_path, f"FROM {name}")
        for name in ("page_views", "blacklist_edits")
    }
    restated_rows = [(hour(0), "aa", title, 3, hour(9)) for title in "BC"]
    write_tables(tmp_path, {**rows, "restated_views": restated_rows})
    for command in ("store-report", "restate-report", "refresh-report"):
        assert main([command, *tables]) == 0
    assert read_titles(spark, tables[-1]) == ["C"]
    rows["blacklist_edits"].append((2, hour(10), "remove", "aa", "B"))
    write_tables(tmp_path, rows)
    assert main(["refresh-report", *tables]) == 0
    assert read_titles(spark, tables[-1]) == ["B", "C"]


def test_compare_raises_when_both_reports_are_missing(tmp_path):
    with pytest.raises(FileNotFoundError, match="No report is stored"):
        main(
            [
                "compare",
                "--production",
                f"{tmp_path}/one",
                "--staging",
                f"{tmp_path}/other",
            ]
        )


@pytest.mark.parametrize("kind", ["report", "page-totals", "latest-records"])
def test_merge_defers_incomplete_day_to_next_run(spark, tables, kind):
    assert main(["merge", kind, *tables, "--before", "2024-03-01"]) == 0
    assert read_titles(spark, tables[-1]) == ["A"]
    assert main(["merge", kind, *tables]) == 0
    assert read_titles(spark, tables[-1]) == ["A", "B"]


@pytest.mark.parametrize(
    ("command", "row_count"),
    [
        ("merge-blacklist", 1),
        ("compact series", 2),
        ("compact sketches", 1),
        ("stream totals", 1),
        ("stream leaderboard", 2),
        ("stream periods", 2),
        ("stream unique", 2),
        ("stream routes", 2),
    ],
)
def test_table_commands_write_plain_parquet(spark, tables, command, row_count):
    assert main([*command.split(), *tables]) == 0
    assert spark.read.parquet(tables[-1]).count() == row_count


def test_export_applies_writer_options(spark, tables):
    export_args = ["export", *tables[:2], "--output", tables[-1]]
    assert main([*export_args, "--files", "1", "--option", "sep=;"]) == 0
    assert_rows_equal(
        spark.read.csv(tables[-1], sep=";").select("_c2"), [("A",), ("B",)]
    )


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            ["query", "top_rows_per_domain", "--data", awkward_dir, "--output", output]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), awkward_dir, TOP_ROWS_PER_DOMAIN_SQL)


def test_printed_sql_runs_unchanged_on_duckdb(awkward_dir, capsys):
    main(["sql"])
    rows = fetch_sql_rows(awkward_dir, capsys.readouterr().out)
    assert sorted(rows, key=repr) == sorted(
        fetch_sql_rows(awkward_dir, REPORT_ROWS_SQL), key=repr
    )


def test_bucket_option_resolves_to_output_location():
    args = build_parser().parse_args(
        "report --source s --blacklist b -b reports-main".split()
    )
    assert args.output == "s3a://reports-main/pageviews"


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("-b reports -s 2024-02-30-00", "Invalid date"),
        ("-b reports -e tomorrow", "Invalid date"),
        ("-b Reports", "Invalid bucket name"),
        ("--output /", "Invalid location"),
        ("-s 2024-02-29-00", "required"),
        ("-b reports --top 0", "at least 1"),
        ("-b reports --conf spark.master", "Expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(f"report --source s --blacklist b {arguments}".split())
    assert complaint in capsys.readouterr().err
