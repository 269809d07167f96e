"""Binary files that tasks write to and read from shared storage.

A task writes under a name of its own attempt and reports that name in its
output rows. When a task runs again, after a lost executor or as a speculative
copy, only the rows of the successful attempt are kept, so only its files are
ever read.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark import TaskContext


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI such as ``file:///x``, ``file:/x`` or ``hdfs://h/x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


@contextmanager
def new_file(folder: str, suffix: str):
    """A file of this task attempt in ``folder``: gives its path and an open stream."""
    system, inner = resolve(folder)
    system.create_dir(inner, recursive=True)
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{inner}/{name}", compression=None, buffer_size=1 << 20) as out:
        yield f"{folder}/{name}", out


class Reader:
    """Reads byte ranges, keeping the file of the last range open."""

    def __init__(self):
        self.path, self.file = None, None

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self.path:
            self.close()
            system, inner = resolve(path)
            self.path, self.file = path, system.open_input_file(inner)
        self.file.seek(offset)
        data = self.file.read(length)
        if len(data) != length:
            raise ValueError(f"{path} ends before byte {offset + length}")
        return data

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
        self.path, self.file = None, None
