"""Executor-side file I/O using Arrow. Paths must be absolute and include a scheme."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

BUFFER_BYTES = 1 << 20


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


@contextmanager
def created(path: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file for writing and rename it to ``path`` on success.

    Readers never see partial output from a failed task, and a retried task overwrites its own file.
    """
    arrow_fs, target_path = resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f".{uuid.uuid4().hex}.draft"
    )
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, target_path)


def open_buffered(path: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    arrow_fs, file_path = resolve_filesystem(path)
    return io.BufferedReader(arrow_fs.open_input_file(file_path), BUFFER_BYTES)
