"""Executor-side I/O for individual files on shared storage, using Arrow's file systems.

Paths are qualified Hadoop paths (``file:/data/x``, ``hdfs://host/x``, ``s3a://bucket/x``).
A file is represented by a row with either a qualified ``path`` or its content in ``body``.
"""

import hashlib
import io
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from eventlake.functions.file_names import PARTIAL_SUFFIX
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

CHUNK_BYTES = 1 << 20

_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows one at a time, since each may contain an entire file."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    file_system, prefix = _file_systems[root]
    return file_system, prefix.rstrip("/") + uri_path


def list_folder(folder: str) -> list[fs.FileInfo]:
    """List a folder's entries non-recursively. Return an empty list if it does not exist."""
    file_system, path = locate(folder)
    return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))


def open_file(file: dict) -> BinaryIO:
    if "body" in file:
        return io.BytesIO(file["body"])
    file_system, path = locate(file["path"])
    return file_system.open_input_stream(path, compression=None)


def partial_name(file_name: str, writer: str = "") -> str:
    """Return the temporary name used while a file is being written.

    The name is deterministic, so a retry overwrites an interrupted download. It is a hash so that
    it never exceeds the name length limit or collides with another published file.
    """
    return f".{hashlib.sha256(file_name.encode()).hexdigest()[:32]}{writer}{PARTIAL_SUFFIX}"


@contextmanager
def whole_file(target: str, writer: str = "") -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``target`` on success."""
    file_system, path = locate(target)
    folder, name = posixpath.split(path)
    file_system.create_dir(folder)
    temp_path = posixpath.join(folder, partial_name(name, writer))
    output = file_system.open_output_stream(temp_path, compression=None)
    try:
        with output:
            yield output
        file_system.move(temp_path, path)
    except Exception:
        file_system.delete_file(temp_path)
        raise


def write_atomically(content: BinaryIO, target: str, writer: str = "") -> int:
    """Copy a stream to ``target`` atomically and return the number of bytes written."""
    with whole_file(target, writer) as output:
        while chunk := content.read(CHUNK_BYTES):
            output.write(chunk)
        return output.tell()
