"""Unzipping and decoding landed archives on the executors.

Each archive holds one Latin-1 CSV.  Archives do not split, so the job gives
every archive its own task: the archive list is repartitioned to one row per
partition and a ``mapInPandas`` function streams the member through a decoder
in bounded pieces, writing to a name unique to the task attempt and renaming it
into place when complete.  The output is either the plain text or a table of
numbered lines, which Spark can deal to many tasks however large the archive
is.  Output that already exists is reused, so a rerun only extracts what is
missing.  Files are reached through ``pyarrow.fs``, so local paths and cluster
file systems (``hdfs://``, ``s3://``, ...) both work.
"""

from __future__ import annotations

import io
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.sources.files import filesystem

# What a damaged, encrypted or oddly compressed archive raises while it is read.
UNREADABLE = (OSError, EOFError, RuntimeError, NotImplementedError, zipfile.BadZipFile, zlib.error)
CHUNK_BYTES = 1 << 20
# Numbered lines per row group, the least that one task reads.
GROUP_LINES = 1 << 18
LINES_SCHEMA = pa.schema({"file_name": pa.string(), "line_number": pa.int64(), "line": pa.string()})


class _SeekableSource:
    """A pyarrow input file as zipfile expects it: out-of-range seeks raise OSError."""

    def __init__(self, raw):
        self._raw = raw

    def seek(self, offset: int, whence: int = 0) -> int:
        try:
            return self._raw.seek(offset, whence)
        except ValueError as exc:
            raise OSError(str(exc)) from exc

    def __getattr__(self, name):
        return getattr(self._raw, name)


def _exists(filesystem, path: str) -> bool:
    from pyarrow import fs

    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def write_text(source, target, archive: str) -> None:
    """The member as UTF-8."""
    while chunk := source.read(CHUNK_BYTES):
        # Latin-1 maps every byte to one character, so chunk edges never split one.
        target.write(chunk.decode("latin-1").encode("utf-8"))


def write_lines(source, target, archive: str) -> None:
    """The member's numbered lines, without their line ends, as Parquet with the columns of ``LINES_SCHEMA``."""
    with pq.ParquetWriter(target, LINES_SCHEMA) as writer:
        start, reader = 0, io.TextIOWrapper(source, "latin-1", newline="\n")
        while group := list(islice(reader, GROUP_LINES)):
            lines = [line.removesuffix("\n").removesuffix("\r") for line in group]
            columns = [[f"{archive}.csv"] * len(lines), range(start, start + len(lines)), lines]
            writer.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, LINES_SCHEMA)], schema=LINES_SCHEMA))
            start += len(lines)


def extract_one(
    archive: str, zip_path: str, out_dir: str, suffix: str = "csv", write: Callable = write_text
) -> tuple[str, str | None, str, str | None]:
    """Extract and decode one archive; returns (archive, path, status, error)."""
    out_fs, out_root = filesystem(out_dir.rstrip("/"))
    target = f"{out_root}/{archive}.{suffix}"
    shown = f"{out_dir.rstrip('/')}/{archive}.{suffix}"
    if _exists(out_fs, target):
        return archive, shown, "reused", None
    in_fs, in_path = filesystem(zip_path)
    partial = f"{target}.{uuid.uuid4().hex}.partial"
    try:
        with in_fs.open_input_file(in_path) as raw, zipfile.ZipFile(_SeekableSource(raw)) as zf:
            members = [m for m in zf.infolist() if not m.is_dir()]
            if len(members) != 1:
                return archive, None, "failed", f"archive holds {len(members)} members, expected exactly one"
            out_fs.create_dir(out_root, recursive=True)
            with zf.open(members[0]) as source, out_fs.open_output_stream(partial) as stream:
                write(source, stream, archive)
            if _exists(out_fs, target):
                # Another attempt of this task finished first; keep its output.
                out_fs.delete_file(partial)
            else:
                out_fs.move(partial, target)
    except UNREADABLE as exc:
        if _exists(out_fs, partial):
            out_fs.delete_file(partial)
        return archive, None, "failed", f"{type(exc).__name__}: {exc}"
    return archive, shown, "extracted", None


def _extract(archives: DataFrame, out_dir: str, path_column: str, suffix: str, write: Callable) -> DataFrame:
    n = max(1, archives.count())
    # Range partitioning on the distinct names spreads the archives about one per task.
    spread = archives.select("archive", "path").repartitionByRange(n, "archive")
    columns = ["archive", path_column, "status", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [extract_one(a, p, out_dir, suffix, write) for a, p in zip(batch["archive"], batch["path"])]
            yield pd.DataFrame(rows, columns=columns)

    return spread.mapInPandas(run, ", ".join(f"{c} string" for c in columns))


def archive_extract(archives: DataFrame, out_dir: str) -> DataFrame:
    """Extract every archive of ``archives`` (columns ``archive``, ``path``) into ``out_dir``.

    Returns one row per archive: archive, csv_path (NULL on failure), status
    ('extracted', 'reused' or 'failed') and error.
    """
    return _extract(archives, out_dir, "csv_path", "csv", write_text)


def archive_lines(archives: DataFrame, out_dir: str) -> DataFrame:
    """Extract every archive as a Parquet file of numbered lines, as :func:`scan_records` reads them.

    Returns one row per archive: archive, lines_path (NULL on failure), status and error.
    """
    return _extract(archives, out_dir, "lines_path", "parquet", write_lines)
