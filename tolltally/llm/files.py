"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def new_file(folder: str, stem: str, ending: str) -> str:
    """A path that no other task attempt uses.

    Each attempt writes files of its own; readers follow the table of files
    that the successful attempts returned, so a lost executor or a repeated
    task leaves no half-written or doubled data in what is read.
    """
    return f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex}{ending}"
