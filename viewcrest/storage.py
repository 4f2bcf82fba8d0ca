"""Metadata operations on Hadoop-compatible file systems, and cluster-wide scratch storage."""

import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from posixpath import basename, commonprefix, dirname

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_PATH_CLASS = "org.apache.hadoop.fs.Path"

# Signature of `materialize` and of the equivalent function yielded by `workspace`.
Materializer = Callable[[DataFrame, str], DataFrame]


def escaped(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally.

    Spark readers treat every path as a glob, so all read paths must be escaped. Writers and the
    `basePath` option take literal paths.
    """
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(location))


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, _PATH_CLASS)(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, _ = _get_fs_and_path(spark, folder)
    return (
        fs.globStatus(
            _get_jvm_class(spark, _PATH_CLASS)(f"{escaped(folder)}/{pattern}")
        )
        or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Storage errors are raised, not swallowed."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, which resolves identically on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a Hadoop glob, or [] if it is missing."""
    statuses = _glob(spark, folder, pattern)
    if not statuses:
        return []
    # Concatenate in the JVM to fetch all paths in one Py4J call instead of several per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(joined_paths.split("\0"))


def get_file_sizes(spark: SparkSession, paths: Iterable[str]) -> dict[str, int]:
    """Return the size in bytes of each existing path, using one listing per directory."""
    paths_by_folder = defaultdict(dict)
    for path in paths:
        paths_by_folder[dirname(path)][basename(path)] = path
    return {
        paths_by_name[name]: status.getLen()
        for folder, paths_by_name in paths_by_folder.items()
        for status in _glob(
            spark, folder, f"{escaped(commonprefix(list(paths_by_name)))}*"
        )
        if (name := status.getPath().getName()) in paths_by_name
    }


def move(spark: SparkSession, location: str, target: str) -> None:
    """Rename a fully written file within one file system. `target` must not already exist."""
    fs, path = _get_fs_and_path(spark, location)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(path, target_path):
        raise OSError(f"Could not move {location} to {target}.")


def move_each(
    spark: SparkSession, relative_paths: Collection[str], source: str, target: str
) -> None:
    """Move `relative_paths` with few storage calls. They must not already exist in `target`."""
    (fs, _), path_class = _get_fs_and_path(spark, source), _get_jvm_class(
        spark, _PATH_CLASS
    )
    for folder in {dirname(f"{target}/{path}") for path in relative_paths}:
        fs.mkdirs(path_class(folder))
    for path in relative_paths:
        if not fs.rename(
            path_class(f"{source}/{path}"), path_class(f"{target}/{path}")
        ):
            raise OSError(f"Could not move {path} from {source} to {target}.")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent directories, unless it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="viewcrest-", ignore_cleanup_errors=True)


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/viewcrest/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a unique directory, by default under the shared directory, and delete it on exit.

    The directory is kept if the block raises, so that a later run can recover its contents.
    """
    location = (
        f"{parent}/{label}-{uuid.uuid4().hex}"
        if parent
        else create_scratch_path(spark, label)
    )
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)
    yield location
    fs.delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared directory and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics. The
    files back a lazy result, so cleanup is left to the shared directory's retention policy.
    """
    return _write_and_reload(df, create_scratch_path(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a `materialize` function for intermediate tables, which are deleted on exit."""
    with scratch_folder(spark, label) as folder:
        yield lambda df, name: _write_and_reload(
            df, f"{folder}/{name}-{uuid.uuid4().hex}"
        )


def _write_and_reload(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escaped(location))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Lost blocks are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
