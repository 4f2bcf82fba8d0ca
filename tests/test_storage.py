"""Tests for scratch storage in the session's shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from viewcrest import storage


def make_stub_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=sc
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_stub_session("yarn", "hdfs:///shared/")
    first_path = storage.create_scratch_path(spark, "x")
    second_path = storage.create_scratch_path(spark, "x")
    assert (
        first_path.startswith("hdfs:///shared/viewcrest/x-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session(master))


def test_local_session_without_checkpoint_dir_reuses_temp_dir():
    spark = make_stub_session("local[2]")
    assert storage.shared_folder(spark) == storage.shared_folder(spark)


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with storage.scratch_folder(spark, "work", str(tmp_path)) as scratch_dir:
        Path(scratch_dir, "file").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_materialized_dataframe_reads_from_shared_folder(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2]
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_workspace_deletes_its_tables_on_exit(spark):
    with storage.workspace(spark, "work") as materialize:
        files = materialize(spark.range(3), "numbers").inputFiles()
        assert files and all(storage.exists(spark, path) for path in files)
    assert not any(storage.exists(spark, path) for path in files)
