"""Helpers to build small test inputs and compare results."""

import gzip
import re
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewcrest.queries.shared_sql import COUNTED_CTE
from viewcrest.schemas import TABLE_SCHEMAS

START = datetime(2024, 2, 29, 22)


def hour(offset):
    """Return the timestamp `offset` hours after `START`, which is two hours before month end."""
    return START + timedelta(hours=offset)


def key(offset):
    return f"{hour(offset):%Y-%m-%d-%H}"


def create_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder, tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir, sql):
    """Run SQL in an in-process DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def fetch_sql_rows(data_dir, sql):
    return run_duckdb_query(data_dir, sql).fetchall()


def hourly_page_views(data_dir):
    """Return the sum of positive view counts for each page, keyed by hour."""
    totals_sql = "SELECT domain_code, page_title, view_hour, sum(count_views) FROM counted GROUP BY ALL"
    views_by_page = defaultdict(dict)
    for domain, title, view_hour, views in fetch_sql_rows(
        data_dir, f"WITH {COUNTED_CTE} {totals_sql}"
    ):
        views_by_page[domain, title][view_hour] = views
    return views_by_page


def assert_rows_equal(df, expected):
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""

    def comparison_key(row):
        return repr([float if isinstance(value, float) else value for value in row])

    def extract_floats(rows):
        sorted_rows = sorted(
            (row for row in rows if float in map(type, row)), key=comparison_key
        )
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual = df.collect()
    actual_counts = Counter(map(comparison_key, actual))
    expected_counts = Counter(map(comparison_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:5], missing[:5]) == ([], [])
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-12
    )


def assert_matches_sql(df, data_dir, sql):
    expected = run_duckdb_query(data_dir, sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def reference_report(records, blacklist, top_n=25):
    """Compute the expected top-N report from (hour, domain, title, count, ...) tuples in pure Python."""
    blacklisted_pages = {page for page in blacklist if None not in page}
    groups = defaultdict(list)
    for row in records:
        if row[1:3] not in blacklisted_pages:
            groups[row[:2]].append(row)

    def sort_key(row):
        title, count = row[2:4]
        return count is None, -(count or 0), title is not None, title or "", row[4:]

    return [
        row for rows in groups.values() for row in sorted(rows, key=sort_key)[:top_n]
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df):
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "1000"):
        return " ".join(
            re.findall(r"PushedFilters: \[(.*?)\], Read", get_physical_plan(df))
        )


@contextmanager
def rows_scanned(spark, folder):
    """Yield a list that is filled on exit with the row count of each scan of `folder` in the block."""
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList().takeRight(200))
        }

    previous_ids, row_counts = get_execution_ids(), []
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield row_counts
    for execution_id in sorted(get_execution_ids() - previous_ids):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        row_counts.extend(
            int(metric_values[metric.accumulatorId()].replace(",", ""))
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan") and str(folder) in node.desc()
            for metric in as_java(node.metrics())
            if metric.name() == "number of output rows"
            and metric.accumulatorId() in metric_values
        )


def track_row_evaluations(df):
    """Return a DataFrame with the same rows and an accumulator that counts every row evaluation."""
    accumulator = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        accumulator.add(1)
        return True

    return df.where(udf(count_row, "boolean").asNondeterministic()()), accumulator


def get_partition_sizes(df):
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


def snapshot_mtimes(folder):
    """Map each file under `folder` to its modification time, to verify what a job left unchanged."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def find_changed_folders(before, after):
    """Return the non-hidden top-level folders that differ between two `snapshot_mtimes` results."""
    names = {path.partition("/")[0] for path, _ in before.items() ^ after.items()}
    return {name for name in names if not name.startswith(("_", "."))}


@contextmanager
def setting(spark, name, value):
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


class ReportWorkspace:
    """Manage the report job's input and output files without Spark."""

    def __init__(self, root):
        self.source = root / "source"
        self.blacklist = root / "banned"
        self.output = root / "out"
        self.source.mkdir()
        self.blacklist.touch()

    @property
    def locations(self):
        return str(self.source), str(self.blacklist), str(self.output)

    def add_dump(self, offset, lines, suffix=""):
        path = (
            self.source
            / f"{hour(offset + 1):%Y/%Y-%m/pageviews-%Y%m%d-%H}0000.gz{suffix}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
        return path

    def folder(self, offset):
        return self.output / f"datetime={key(offset)}"

    def published(self, offset):
        """Return the lines of the single data file in an hour's output partition."""
        [path] = self.folder(offset).glob("part-*.csv.gz")
        return gzip.decompress(path.read_bytes()).decode().split("\n")[:-1]
