"""The monthly pipeline: rebuild the typed model and aggregates, check, publish.

Every stage stores its output as Parquet before the next stage reads it, so
later stages start from pruned columnar scans instead of recomputing the
lineage, and a lost executor only re-runs the stage it was working on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType

from firmstat.operators.aggregates import AGGREGATE_NAMES, median_capital, oldest_active
from firmstat.operators.joins import bounded_broadcasts
from firmstat.operators.model import clean_companies, clean_establishments, dim_activity, dim_municipality
from firmstat.operators.quality import quality_report
from firmstat.operators.shared_counts import counted_aggregates, shared_counts
from firmstat.session import run_concurrently

MODEL_NAMES = ["companies", "establishments", "dim_activity", "dim_municipality"]

MANIFEST_SCHEMA = StructType(
    [
        StructField("export_date", DateType(), True),
        StructField("snapshot", StringType(), True),
        StructField("establishments", LongType(), True),
        StructField("aggregates", MapType(StringType(), LongType(), True), True),
    ]
)


@dataclass
class Model:
    """The four typed tables of one snapshot."""

    companies: DataFrame
    establishments: DataFrame
    dim_activity: DataFrame
    dim_municipality: DataFrame
    snapshot: str | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "companies": self.companies,
            "establishments": self.establishments,
            "dim_activity": self.dim_activity,
            "dim_municipality": self.dim_municipality,
        }


def snapshot_date(snapshot: str | None) -> dt.date | None:
    """The date a ``YYYY-MM-DD`` snapshot label stands for, if it is one."""
    try:
        return dt.date.fromisoformat(snapshot) if snapshot else None
    except ValueError:
        return None


def build_model(
    company_rows: DataFrame,
    establishment_rows: DataFrame,
    activity_codes: DataFrame,
    municipality_codes: DataFrame,
    snapshot: str,
) -> Model:
    """Typed tables of one snapshot (lazy); dimensions are size-checked for broadcast once here."""
    act, mun = bounded_broadcasts(dim_activity(activity_codes), dim_municipality(municipality_codes))
    return Model(clean_companies(company_rows, snapshot), clean_establishments(establishment_rows, snapshot), act, mun, snapshot)


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def write_table(df: DataFrame, path: str) -> None:
    """Replace a stored table completely."""
    df.write.mode("overwrite").parquet(path)


def write_tables(tables: dict[str, DataFrame]) -> None:
    """Replace several independent stored tables, their write jobs running concurrently."""
    run_concurrently([partial(write_table, df, path) for path, df in tables.items()])


def materialize(model: Model, warehouse: str, as_of: dt.date | str | None = None) -> tuple[Model, dict[str, DataFrame]]:
    """Store the typed tables, then the eleven aggregates built from the stored tables.

    The nine aggregates that count establishments come from one pass over them,
    whose counts are stored first, one folder per set of keys.  Every run replaces
    every table.  Returns the stored model and aggregates as DataFrames reading
    the written Parquet.
    """
    spark = model.establishments.sparkSession
    write_tables({_path(warehouse, "model", name): df for name, df in model.as_dict().items()})
    stored = Model(*[spark.read.parquet(_path(warehouse, "model", n)) for n in MODEL_NAMES], snapshot=model.snapshot)
    stored.dim_activity, stored.dim_municipality = bounded_broadcasts(stored.dim_activity, stored.dim_municipality)
    est, co, act, mun = stored.establishments, stored.companies, stored.dim_activity, stored.dim_municipality
    counts, path = shared_counts(est, act, as_of), _path(warehouse, "counts")
    run_concurrently(
        [
            lambda: counts.write.mode("overwrite").partitionBy("key_set").parquet(path),
            lambda: write_table(median_capital(est, co, act), _path(warehouse, "aggregates", "median_capital")),
            lambda: write_table(oldest_active(est, co, act), _path(warehouse, "aggregates", "oldest_active")),
        ]
    )
    counted = counted_aggregates(spark.read.schema(counts.schema).parquet(path), act, mun)
    write_tables({_path(warehouse, "aggregates", name): df for name, df in counted.items()})
    return stored, {n: spark.read.parquet(_path(warehouse, "aggregates", n)) for n in AGGREGATE_NAMES}


def row_counts(tables: dict[str, DataFrame], name_column: str = "table_name", count_column: str = "rows") -> DataFrame:
    """One row per table: its name and row count, in the given order (a single job over all tables)."""
    if not tables:
        return SparkSession.active().createDataFrame([], f"{name_column} string, {count_column} bigint")
    frames = [
        df.agg(F.count(F.lit(1)).alias(count_column)).select(F.lit(name).alias(name_column), count_column)
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def store_quality(model: Model, warehouse: str) -> DataFrame:
    """Run the four quality checks and store their values as one long table; values never fail the run."""
    path = _path(warehouse, "quality", "report")
    write_table(quality_report(model.companies, model.establishments, model.dim_activity, model.dim_municipality), path)
    return model.establishments.sparkSession.read.parquet(path)


def manifest(
    aggregates: dict[str, DataFrame], establishments: DataFrame, export_date: dt.date | None, label: str | None = None
) -> DataFrame:
    """One-row manifest: export date, snapshot label ('' if none), fact count, rows per aggregate."""
    counts = row_counts({n: aggregates[n] for n in sorted(aggregates)}, "name", "rows")
    agg_map = counts.agg(F.map_from_entries(F.collect_list(F.struct("name", "rows"))).alias("aggregates"))
    fact = establishments.agg(F.count(F.lit(1)).alias("establishments"))
    date = F.lit(export_date) if export_date is not None else F.current_date()
    both = fact.unionByName(agg_map, allowMissingColumns=True).agg(
        F.max("establishments").alias("establishments"), F.first("aggregates", ignorenulls=True).alias("aggregates")
    )
    return both.select(
        date.cast("date").alias("export_date"),
        F.lit(label if label is not None else "").alias("snapshot"),
        F.col("establishments").cast("bigint").alias("establishments"),
        F.col("aggregates"),
    )


def export(
    aggregates: dict[str, DataFrame],
    establishments: DataFrame,
    out_dir: str,
    export_date: dt.date | None,
    label: str | None = None,
) -> DataFrame:
    """Write each aggregate to its own Parquet output, then the manifest as JSON, last.

    File counts follow the final shuffle, which adaptive execution coalesces
    for small aggregates.  Returns (name, rows) of the written outputs,
    counted from what was written.
    """
    spark = establishments.sparkSession
    write_tables({_path(out_dir, name): aggregates[name] for name in sorted(aggregates)})
    written = {n: spark.read.parquet(_path(out_dir, n)) for n in sorted(aggregates)}
    manifest(written, establishments, export_date, label).coalesce(1).write.mode("overwrite").json(
        _path(out_dir, "manifest")
    )
    return row_counts(written, "name", "rows")


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The manifest of a publication, or None when it is missing (readers must cope)."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(_path(out_dir, "manifest"))
    except AnalysisException:
        return None


def read_exports(spark: SparkSession, out_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The published aggregates of an export folder, with month buckets normalised to dates.

    Reports can run on these instead of recomputing the aggregates; a missing
    output is left out of the result.
    """
    out: dict[str, DataFrame] = {}
    for name in names or AGGREGATE_NAMES:
        try:
            df = spark.read.parquet(_path(out_dir, name))
        except AnalysisException:
            continue
        if "month" in df.columns:
            df = df.withColumn("month", F.col("month").cast("date"))
        out[name] = df
    return out
