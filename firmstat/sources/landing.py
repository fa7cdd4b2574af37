"""Choosing what to load from the landing area.

The landing area is a listing of ``<root>/<snapshot>/<file>`` entries (for
example from ``spark.read.format('binaryFile')`` without content, or a
catalogue table), with columns ``path``, ``size_bytes`` and, for zip files,
``members``.  These functions turn it into the archives of one snapshot,
expanded by group and routed to their staging tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmstat.sources.layouts import GROUPS, PREFIX_TABLES

SNAPSHOT_PATTERN = r"^20[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


class NoSnapshotError(LookupError):
    """The landing area holds no snapshot folder."""


def folder_of(path: Column) -> Column:
    """Name of the folder directly holding the file."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def file_name_of(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def with_location(landed: DataFrame) -> DataFrame:
    """Add ``snapshot`` (the parent folder) and ``file_name`` to a landing listing."""
    return landed.withColumn("snapshot", folder_of(F.col("path"))).withColumn("file_name", file_name_of(F.col("path")))


def resolve_snapshot(landed: DataFrame, snapshot: str | None = None) -> str:
    """The requested snapshot, else the greatest snapshot folder name; fails when there is none."""
    if snapshot is not None:
        return snapshot
    folders = with_location(landed).where(F.col("snapshot").rlike(SNAPSHOT_PATTERN))
    latest = folders.agg(F.max("snapshot")).first()[0]
    if latest is None:
        raise NoSnapshotError("no snapshot folder in the landing area")
    return latest


def snapshot_select(landed: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Files directly in the chosen snapshot folder: snapshot, file_name, path, size_bytes."""
    chosen = resolve_snapshot(landed, snapshot)
    files = with_location(landed).where(F.col("snapshot") == F.lit(chosen))
    return files.select("snapshot", "file_name", "path", F.col("size_bytes").cast("bigint").alias("size_bytes"))


def _snapshot_files(landed: DataFrame, snapshot: str | None) -> DataFrame:
    chosen = resolve_snapshot(landed, snapshot)
    return with_location(landed).where(F.col("snapshot") == F.lit(chosen))


def expected_archives(group: str = "refs", name: str | None = None) -> list[str]:
    """Archive names of a group, or just ``name`` when given; unknown groups fail."""
    if name is not None:
        return [name]
    if group not in GROUPS:
        raise ValueError(f"unknown archive group {group!r}; expected one of {sorted(GROUPS)}")
    return list(GROUPS[group])


def select_archives(landed: DataFrame, names: Sequence[str], snapshot: str | None = None) -> DataFrame:
    """Archives ``<name>.zip`` of the snapshot whose name is listed (exact case); missing ones are skipped."""
    files = _snapshot_files(landed, snapshot)
    wanted = {f"{n}.zip": n for n in names}
    mapping = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair]) if wanted else None
    if mapping is None:
        return files.where(F.lit(False)).select(F.col("file_name").alias("archive"), "path", "members")
    selected = files.where(F.col("file_name").isin(list(wanted)))
    return selected.select(mapping[F.col("file_name")].alias("archive"), "path", "members")


def shard_select(
    landed: DataFrame, snapshot: str | None = None, group: str = "refs", name: str | None = None
) -> DataFrame:
    """Expand a group, or one explicit archive name, to the archives that actually landed."""
    return select_archives(landed, expected_archives(group, name), snapshot)


def archive_prefix(stem: Column) -> Column:
    """Longest leading run of ASCII letters."""
    return F.regexp_extract(stem, r"^[A-Za-z]*", 0)


def route_table(prefix: Column) -> Column:
    """Staging table of a prefix (case-sensitive); NULL for unknown prefixes."""
    mapping = F.create_map(*[F.lit(x) for pair in PREFIX_TABLES.items() for x in pair])
    return mapping[prefix]


def file_routing(landed: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Route every '.zip' file of the snapshot to its staging table; unknown prefixes get NULL, known false."""
    zips = _snapshot_files(landed, snapshot).where(F.col("file_name").endswith(".zip"))
    stem = F.regexp_replace(F.col("file_name"), r"\.zip$", "")
    routed = zips.select("path", archive_prefix(stem).alias("prefix"))
    routed = routed.withColumn("table_name", route_table(F.col("prefix")))
    return routed.withColumn("known", F.col("table_name").isNotNull())


def list_landing(spark, root: str) -> DataFrame:
    """List a landing folder on shared storage as (path, size_bytes, modified), without reading content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified"))
    )
    return files
