"""Continuous ingestion of archives as they are listed in the landing area.

New listing rows (path, size_bytes, modified, members) arrive as Parquet
files in a folder.  A Structured Streaming query picks them up in any order
and batch size; each micro-batch keeps the complete archives of snapshot
folders (no partial downloads, no non-zip files), validates them as in
:func:`firmstat.sources.staging.load_report` and writes the records of good
archives to staging.  The stream's checkpoint records which listing files
were processed, so a restart resumes without loss or repeats; outputs are
partitioned by (snapshot, archive) and written with dynamic partition
overwrite, so a micro-batch replayed after a failure rewrites exactly what it
wrote before, and an archive listed twice is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from firmstat.sources.landing import SNAPSHOT_PATTERN, file_name_of, folder_of
from firmstat.sources.layouts import LAYOUTS, LINE_LOADED_ARCHIVES
from firmstat.sources.records import scan_records
from firmstat.sources.staging import LOADED, archive_outcomes, file_checks

LANDED_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modified", TimestampType(), False),
        StructField("members", ArrayType(StringType(), True), True),
    ]
)

REPORT_SCHEMA = (
    "snapshot string, archive string, table_name string, outcome string, rows bigint, error string"
)


def _report_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/stream/report"


def _staging_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/stream/staging/{table}"


def read_stream_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per (snapshot, archive) outcome of everything the stream has loaded so far."""
    try:
        # An explicit schema keeps the partition values as text (no date inference).
        return spark.read.schema(REPORT_SCHEMA).parquet(_report_path(warehouse)).select(
            "snapshot", "archive", "table_name", "outcome", "rows", "error"
        )
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA)


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot", "archive")
        .parquet(path)
    )


def process_listing_batch(
    batch: DataFrame, lines: DataFrame, warehouse: str, names: list[str] | None = None
) -> None:
    """Validate and load the archives of one batch of listing rows."""
    spark = batch.sparkSession
    names = names or LINE_LOADED_ARCHIVES
    wanted = F.create_map(*[F.lit(x) for n in names for x in (f"{n}.zip", n)])
    listed = batch.select(
        folder_of(F.col("path")).alias("snapshot"), file_name_of(F.col("path")).alias("file_name"), "members"
    )
    archives = (
        listed.where(F.col("snapshot").rlike(SNAPSHOT_PATTERN))
        .select("snapshot", wanted[F.col("file_name")].alias("archive"), "members")
        .where(F.col("archive").isNotNull())
        .dropDuplicates(["snapshot", "archive"])
    )
    # The batch's archive list is bounded by the listing batch; the name set bounds the files to parse.
    present = [r["archive"] for r in archives.select("archive").distinct().collect()]
    if not present:
        return
    records = scan_records(lines.where(F.col("file_name").isin([f"{a}.csv" for a in present])))
    records = records.checkpoint(eager=True)
    report = archive_outcomes(archives, file_checks(records), ["snapshot"])
    # An archive already loaded by an earlier batch is not loaded again.
    done = read_stream_report(spark, warehouse).select("snapshot", "archive")
    report = report.join(done, ["snapshot", "archive"], "left_anti")
    rows = [r.asDict() for r in report.collect()]
    good = [r for r in rows if r["outcome"] == LOADED]
    by_table: dict[str, list[tuple[str, str]]] = {}
    for r in good:
        by_table.setdefault(r["table_name"], []).append((r["snapshot"], r["archive"]))
    for table, pairs in by_table.items():
        pairs_df = spark.createDataFrame(pairs, "snapshot string, archive string").withColumn(
            "file_name", F.concat("archive", F.lit(".csv"))
        )
        fields = [F.col("fields")[i].alias(n) for i, n in enumerate(LAYOUTS[table])]
        staged = records.join(F.broadcast(pairs_df), "file_name", "inner").select(*fields, "snapshot", "archive")
        _overwrite_partitions(staged, _staging_path(warehouse, table))
    if rows:
        _overwrite_partitions(spark.createDataFrame(rows, REPORT_SCHEMA), _report_path(warehouse))


def start_archive_stream(
    spark: SparkSession,
    listing_path: str,
    lines: DataFrame,
    warehouse: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the ingestion stream over listing files under ``listing_path``.

    With ``available_now`` the query processes what is listed and stops;
    otherwise it keeps polling.  Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    listing = reader.parquet(listing_path)
    writer = listing.writeStream.foreachBatch(
        lambda batch, _epoch: process_listing_batch(batch, lines, warehouse)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
