"""Test column expressions for hours, locations, fields and domain codes."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql.functions import col, lit, struct

from tests.support import create_df, get_physical_plan
from viewcrest.functions import domains, hours, locations
from viewcrest.functions.titles import namespace_of
from viewcrest.jobs.arguments import format_hour
from viewcrest.schemas import PAGE_VIEW_SCHEMA
from viewcrest.sources.dumps import get_dump_path, parse_lines


def evaluate(spark, cases, kind, column_fn):
    """Apply `column_fn` to each input in `cases` and return a dict mapping inputs to results."""
    df = create_df(spark, [(case,) for case in cases], f"value {kind}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parse_hour_key_requires_exact_format_and_valid_hour(spark):
    cases = {
        "2021-07-04-23": datetime(2021, 7, 4, 23),
        "2024-02-29-00": datetime(2024, 2, 29, 0),
        "2024-03-10-02": datetime(2024, 3, 10, 2),
        **dict.fromkeys(
            ["2021-07-04-24", "2023-02-29-00", "2021-7-4-2", "2021-07-04-23\n"]
        ),
        **dict.fromkeys(["", None]),
    }
    assert evaluate(spark, cases, "string", hours.parse_hour_key) == cases


def test_hour_functions_handle_dst_transitions_and_pre_epoch_timestamps(spark):
    dst_transitions = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 59)]
    timestamps = [*dst_transitions, datetime(1969, 12, 31, 23, 1)]
    expected_hours = {ts: ts.replace(minute=0) for ts in timestamps}
    assert (
        evaluate(spark, timestamps, "timestamp_ntz", hours.start_of_hour)
        == expected_hours
    )
    expected_keys = {ts: format_hour(ts) for ts in timestamps}
    assert evaluate(spark, timestamps, "timestamp_ntz", hours.hour_key) == expected_keys


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    noon = datetime(2024, 1, 1, 12)
    expected_by_offset = {1.5: 1, 0: 0, -0.000001: -1, -1: -1, -1.5: -2}
    cases = {
        noon + timedelta(seconds=offset): expected
        for offset, expected in expected_by_offset.items()
    }
    seconds_since_noon = partial(
        hours.seconds_between, lit(str(noon)).cast("timestamp_ntz")
    )
    assert evaluate(spark, cases, "timestamp_ntz", seconds_since_noon) == cases


def test_dump_path_uses_end_of_hour(spark):
    cases = {
        datetime(2024, 2, 3, 4): "2024/2024-02/pageviews-20240203-050000.gz",
        datetime(2024, 2, 29, 23): "2024/2024-03/pageviews-20240301-000000.gz",
        datetime(2023, 12, 31, 23): "2024/2024-01/pageviews-20240101-000000.gz",
    }
    folders = evaluate(spark, cases, "timestamp_ntz", locations.dump_folder)
    file_names = evaluate(spark, cases, "timestamp_ntz", locations.dump_file_name)
    parsed_hours = evaluate(spark, file_names.values(), "string", locations.dump_hour)
    for hour, path in cases.items():
        assert f"{folders[hour]}/{file_names[hour]}" == path
        assert get_dump_path("root", hour) == f"root/{path}"
        assert parsed_hours[file_names[hour]] == hour


def test_dump_hour_is_null_for_invalid_file_names(spark):
    invalid_names = [
        "pageviews-20240203-050000.gz.tmp",
        "pageviews-20240203-240000.gz",
        "2024-02-03-05",
    ]
    assert evaluate(
        spark, invalid_names, "string", locations.dump_hour
    ) == dict.fromkeys(invalid_names)


def test_parse_lines_nulls_only_malformed_fields(spark):
    # Synthetic lines, deliberately malformed for this test.
    cases = {
        "aa Front_Page 19 0": ("aa", "Front_Page", 19),
        "aa A 1 2 3 4": ("aa", "A", 1),
        "aa Only_two": ("aa", "Only_two", None),
        "aa  8 0": ("aa", None, 8),
        " B 3": (None, "B", 3),
        "   0": (None, None, None),
        "\t": ("\t", None, None),
        'aa "open +7': ("aa", '"open', 7),
        '#aa "Q" 007': ("#aa", '"Q"', 7),
        "aa NULL -3": ("aa", "NULL", -3),
        "aa Back\\ 1.5": ("aa", "Back\\", None),
        "aa C 5\t": ("aa", "C", None),
        f"aa D {2**63 - 1}": ("aa", "D", 2**63 - 1),
        f"aa E {-(2**63)}": ("aa", "E", -(2**63)),
        f"aa F {2**63}": ("aa", "F", None),
    }
    lines_df = create_df(
        spark, [(line,) for line in [*cases, "", "   "]], "line_text string"
    )
    parsed_rows = parse_lines(lines_df, PAGE_VIEW_SCHEMA, keep=["line_text"]).collect()
    assert {row[0]: row[1:] for row in parsed_rows} == cases


def test_parse_lines_splits_once_when_fields_are_filtered(spark):
    lines_df = spark.range(3).select(col("id").cast("string").alias("line_text"))
    assert (
        get_physical_plan(parse_lines(lines_df, PAGE_VIEW_SCHEMA).dropna()).count(
            "split("
        )
        == 1
    )


def test_parses_domain_code_into_site_language_project_and_mobile_flag(spark):
    cases = {
        "kelu": ("kelu", "kelu", "", False),
        "kelu.m": ("kelu", "kelu", "", True),
        "kelu.m.d": ("kelu.d", "kelu", "d", True),
        "kelu.m.m": ("kelu.m", "kelu", "m", True),
        "kelu.d.m": ("kelu.d.m", "kelu", "d.m", False),
        "kelu.mw": ("kelu.mw", "kelu", "mw", False),
        "kelu.M": ("kelu.M", "kelu", "M", False),
    }
    extractors = (
        domains.site_of,
        domains.language_of,
        domains.project_of,
        domains.is_mobile,
    )
    actual = evaluate(
        spark,
        cases,
        "string",
        lambda code: struct(*[extract(code) for extract in extractors]),
    )
    assert actual == cases


def test_namespace_is_prefix_before_first_colon_unless_followed_by_underscore(spark):
    cases = {
        "Plain": "",
        "Tool:a:b": "Tool",
        "Saga:_Two:x": "",
        "End:": "End",
        "Tool%3Ax": "",
    }
    assert evaluate(spark, cases, "string", namespace_of) == cases
