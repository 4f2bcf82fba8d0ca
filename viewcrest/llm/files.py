"""Direct file I/O on shared storage from within tasks, for formats Spark does not support.

Locations must be fully qualified, as returned by `viewcrest.storage.qualify_path`.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def committed_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `location` on success."""
    file_system, path = _resolve_filesystem(location)
    directory, filename = posixpath.split(path)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(directory)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
