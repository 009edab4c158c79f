"""Files that tasks write and read in a folder shared by all executors."""

from __future__ import annotations

from pyarrow import fs

from ledgerflow.udf import ship_by_value


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder)


def writable(folder: str) -> tuple[fs.FileSystem, str]:
    """As ``opened``, for a folder that may not exist yet."""
    system, path = opened(folder)
    system.create_dir(path, recursive=True)
    return system, path


ship_by_value(__name__)
