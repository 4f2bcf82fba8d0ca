"""Test delimited exports: format, sort order, file count and round trips."""

import gzip
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, lit, when

from tests.support import assert_rows_equal, create_df, hour
from viewcrest.plans.report import file_order
from viewcrest.schemas import HOURLY_VIEW_SCHEMA, PAGE_VIEW_SCHEMA
from viewcrest.sinks.delimited import write_delimited
from viewcrest.sources.delimited import read_delimited


def read_file_lines(folder):
    paths = sorted(folder.glob("part-*.csv.gz"))
    return [gzip.decompress(path.read_bytes()).decode().splitlines() for path in paths]


def test_default_format_is_space_delimited_gzip_without_header(spark, tmp_path):
    write_delimited(
        create_df(spark, [("aa", "A", 1)], PAGE_VIEW_SCHEMA), str(tmp_path / "out"), 1
    )
    assert read_file_lines(tmp_path / "out") == [["aa A 1"]]


def test_read_applies_schema_and_nulls_malformed_fields(spark, tmp_path):
    (tmp_path / "views.txt").write_text("aa Front_Page 19 0\naa Short\nbb Bad x 0\n")
    df = read_delimited(spark, str(tmp_path / "views.txt"), PAGE_VIEW_SCHEMA)
    assert_rows_equal(
        df, [("aa", "Front_Page", 19), ("aa", "Short", None), ("bb", "Bad", None)]
    )


@pytest.mark.parametrize("options", [None, {"sep": "\t", "header": True}, {"sep": ","}])
def test_round_trip_preserves_all_values_except_empty_strings(spark, tmp_path, options):
    chars = ["", "a", " ", "\t", ",", '"', "\\", "#", "\n", "\r", "\0"]
    titles = {*map("".join, product(chars, repeat=3)), "NULL", "\\N", "é" * 9000, None}
    rows = [(hour(0), title, title, None) for title in titles]
    location = str(tmp_path / "out")
    write_delimited(
        create_df(spark, rows, HOURLY_VIEW_SCHEMA), location, 3, options=options
    )
    expected = [(hour(0), title or None, title or None, None) for title in titles]
    assert_rows_equal(
        read_delimited(spark, location, HOURLY_VIEW_SCHEMA, options), expected
    )


@pytest.mark.parametrize(("partitions", "repeatable"), [(16, False), (1, True)])
def test_output_is_globally_sorted_across_files_with_skewed_keys(
    spark, tmp_path, partitions, repeatable
):
    skewed_count = when(col("id") % 4 == 0, col("id")).otherwise(500)
    df = spark.range(0, 4000, numPartitions=partitions).select(
        concat(lit("d"), skewed_count % 3).alias("domain_code"),
        lit("A").alias("page_title"),
        skewed_count.alias("count_views"),
    )
    write_delimited(
        df, str(tmp_path / "out"), 4, order=file_order(), repeatable=repeatable
    )
    files = read_file_lines(tmp_path / "out")
    rows = [line.split(" ") for lines in files for line in lines]
    assert len(rows) == 4000 and rows == sorted(
        rows, key=lambda row: (row[0], -int(row[2]))
    )
    assert len(files) <= 4 and max(map(len, files)) < 2000


def test_write_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_delimited(
            create_df(spark, [("aa", "A", 1)], PAGE_VIEW_SCHEMA), str(tmp_path), 1
        )
