"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import build_edge_case_tables
from tests.support import ReportWorkspace, setting, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.log.level", "ERROR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with each join strategy."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing one week of realistic traffic data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every table and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def site(tmp_path):
    """Create a workspace with an empty source, blacklist file and output directory."""
    return ReportWorkspace(tmp_path)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run a test against both the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
