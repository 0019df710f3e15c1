"""Files that tasks write to and read from the shared folder of a cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or a URI (file, hdfs, s3, ...)."""
    return fs.FileSystem.from_uri(folder)


@contextmanager
def committed_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A stream to ``folder/name`` that shows under that name only when it is complete.

    It is written under a temporary name and then moved, so a lost or repeated task leaves
    either nothing or the whole file.
    """
    system, path = open_folder(folder)
    temporary = f"{path}/_temporary-{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(temporary) as out:
        yield out
    system.move(temporary, f"{path}/{name}")
