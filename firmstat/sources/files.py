"""Files on any store that pyarrow reaches: local paths, ``file:``, ``hdfs://``, ``s3://`` and so on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager


def filesystem(path: str):
    """The file system of ``path`` and the path as that system names it."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


@contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[str, object]]:
    """Write a file that appears under its final name only when complete.

    ``name`` holds ``{}`` where a part unique to this attempt goes, so a task
    that runs twice never touches the other attempt's file.  Yields the final
    path and the open stream.
    """
    store, root = filesystem(folder.rstrip("/"))
    store.create_dir(root, recursive=True)
    final = name.format(uuid.uuid4().hex[:12])
    partial = f"{root}/.{final}.partial"
    with store.open_output_stream(partial) as stream:
        yield f"{folder.rstrip('/')}/{final}", stream
    store.move(partial, f"{root}/{final}")
