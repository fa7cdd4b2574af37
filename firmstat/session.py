"""Session-level helpers: where jobs keep intermediate and published tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder where this session checkpoints and keeps run tables.

    Uses the checkpoint directory already set on the context, else
    ``spark.checkpoint.dir``.  Only in local mode, when neither is set, a
    fresh temporary folder is made and registered; on a cluster the setting is
    required, because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="firmstat-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and every later use sees the same rows.
    """
    path = new_warehouse(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, column: str, name: str, buckets: int | None = None) -> DataFrame:
    """``df`` stored in buckets of ``column``, so that joins and groups on it need no shuffle any more.

    Tables that are to be joined must have the same number of ``buckets``, by
    default the session's number of shuffle partitions.  The rows are shuffled
    once, when they are written.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
    writer.option("path", new_warehouse(spark, name)).saveAsTable(table)
    return spark.table(table)


# Independent outputs written at the same time; each write is its own Spark job.
CONCURRENT_JOBS = 4


def run_concurrently(tasks: Iterable[Callable[[], object]], concurrency: int = CONCURRENT_JOBS) -> list:
    """Run independent Spark actions from a few driver threads and return their results in order.

    Spark runs jobs submitted from different threads side by side, so the
    fixed cost of each small job overlaps with the others' work.  A failure is
    raised once every submitted action has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Session settings the register jobs are designed for on a large cluster.

    Adaptive execution re-plans at runtime: it coalesces small shuffle
    partitions, splits skewed join partitions and turns joins whose actual
    side is small into broadcasts.  ``shuffle_partitions`` is the starting
    point before coalescing; size it so a partition of the largest shuffle is
    a few hundred MB.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.session.timeZone": "UTC",
        "spark.scheduler.mode": "FAIR",
    }
