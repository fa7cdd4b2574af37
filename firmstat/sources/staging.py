"""Validated loading of archives into the ten staging text tables.

Each archive is validated as a whole before anything is written: an archive
loads completely or not at all, one bad archive does not stop the others, and
the run reports every archive's outcome.  Staging tables are Parquet folders
partitioned by ``snapshot``, so a monthly refresh appends to, or replaces,
only its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from firmstat.session import run_concurrently, stored
from firmstat.sources.landing import archive_prefix, resolve_snapshot, route_table, select_archives
from firmstat.sources.layouts import (
    GROUPS,
    LAYOUTS,
    LINE_LOADED_ARCHIVES,
    PREFIX_TABLES,
    STAGING_TABLES,
    staging_schema,
)
from firmstat.sources.records import scan_records

LOADED = "loaded"
FAILED = "failed"


class ArchiveLoadError(RuntimeError):
    """Raised at the end of a run in which at least one archive failed to load."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"{len(failed)} archive(s) failed to load: {', '.join(sorted(failed))}")
        self.failed = list(failed)


def _widths() -> F.Column:
    return F.create_map(*[x for t, cols in LAYOUTS.items() for x in (F.lit(t), F.lit(len(cols)))])


def file_table(file_name: F.Column) -> F.Column:
    """Staging table of a decoded member ``<archive>.csv``."""
    return route_table(archive_prefix(F.regexp_replace(file_name, r"\.csv$", "")))


def archives_of(tables: Sequence[str]) -> list[str]:
    """Line-loaded archives that belong to the given staging tables."""
    return [n for n in LINE_LOADED_ARCHIVES if PREFIX_TABLES[n.rstrip("0123456789")] in tables]


def file_checks(records: DataFrame) -> DataFrame:
    """Per file: record count and the number of records whose field count is not the layout's."""
    width = _widths()[file_table(F.col("file_name"))]
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("field_count") != width).alias("bad_records"),
        F.max(width).alias("width"),
    )


def archive_outcomes(archives: DataFrame, checks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Judge archives from their listing and their files' checks.

    ``archives`` has ``archive`` and ``members`` (plus any ``keys``, such as
    the snapshot); ``checks`` is :func:`file_checks` of the decoded members,
    where archive X decodes to file X.csv.  An archive fails when its prefix is
    unknown, it does not hold exactly one member, or any record has a field
    count other than its layout's; otherwise it loads with its record count.
    """
    routed = archives.withColumn("table_name", route_table(archive_prefix(F.col("archive"))))
    joined = routed.join(checks, F.concat(routed["archive"], F.lit(".csv")) == checks["file_name"], "left")
    members = F.coalesce(F.size("members"), F.lit(0))
    error = (
        F.when(F.col("table_name").isNull(), F.format_string("unknown archive prefix '%s'", archive_prefix(F.col("archive"))))
        .when(
            F.col("members").isNull() | (F.size("members") != 1),
            F.format_string("archive holds %d members, expected exactly one", members),
        )
        .when(
            F.col("bad_records") > 0,
            F.format_string("%d record(s) with a field count other than %d", F.col("bad_records"), F.col("width")),
        )
    )
    return joined.select(
        *keys,
        "archive",
        "table_name",
        F.when(error.isNull(), F.lit(LOADED)).otherwise(F.lit(FAILED)).alias("outcome"),
        F.when(error.isNull(), F.coalesce(F.col("records"), F.lit(0)).cast("bigint")).alias("rows"),
        error.alias("error"),
    )


def load_report(
    landed: DataFrame,
    lines: DataFrame,
    snapshot: str | None = None,
    names: Sequence[str] = LINE_LOADED_ARCHIVES,
    records: DataFrame | None = None,
) -> DataFrame:
    """Whether each listed archive of the snapshot loads, with its record count or an error.

    See :func:`archive_outcomes` for the rules.  ``records`` may pass
    already-parsed records of ``lines``.
    """
    archives = select_archives(landed, names, snapshot)
    if records is None:
        wanted = [f"{n}.csv" for n in names]
        records = scan_records(lines.where(F.col("file_name").isin(wanted)))
    return archive_outcomes(archives, file_checks(records))


def staging_rows(records: DataFrame, table: str, snapshot: str) -> DataFrame:
    """Records of one staging table as positional text columns plus ``snapshot``."""
    cols = [F.col("fields")[i].alias(name) for i, name in enumerate(LAYOUTS[table])]
    return records.select(*cols, F.lit(snapshot).alias("snapshot"))


def staging_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/staging/{table}"


def create_staging_tables(spark: SparkSession, warehouse: str) -> None:
    """Create the ten staging tables as empty partitioned folders when they do not exist."""
    for table in STAGING_TABLES:
        empty = spark.createDataFrame([], staging_schema(table, with_snapshot=True))
        empty.write.mode("ignore").partitionBy("snapshot").parquet(staging_path(warehouse, table))


def write_staging(df: DataFrame, warehouse: str, table: str, truncate: bool = False) -> None:
    """Append rows to a staging table, or replace only the snapshot partitions they belong to.

    With ``truncate``, each snapshot partition present in ``df`` is emptied once
    and rewritten; other snapshots, and partitions with no incoming rows, stay.
    """
    writer = df.write.partitionBy("snapshot")
    if truncate:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(staging_path(warehouse, table))


def read_staging(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A staging table as stored, every column text."""
    schema = staging_schema(table, with_snapshot=True)
    try:
        return spark.read.schema(schema).parquet(staging_path(warehouse, table))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def staging_load(
    company_rows: DataFrame, establishment_rows: DataFrame, warehouse: str, truncate: bool = False
) -> DataFrame:
    """Write parsed company and establishment records to staging, partitioned by snapshot.

    No value is trimmed or typed and repeated rows are kept.  Returns the
    stored row count per (table_name, snapshot).
    """
    spark = company_rows.sparkSession
    create_staging_tables(spark, warehouse)
    frames = {"companies": company_rows, "establishments": establishment_rows}
    for table, df in frames.items():
        write_staging(df.select(*LAYOUTS[table], "snapshot"), warehouse, table, truncate)
    counts = [
        read_staging(spark, warehouse, table)
        .groupBy("snapshot")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "snapshot", "rows")
        for table in frames
    ]
    return counts[0].unionByName(counts[1])


@dataclass
class IngestResult:
    snapshot: str
    report: list[dict]
    rows: dict[str, int]

    @property
    def failed(self) -> list[str]:
        return [r["archive"] for r in self.report if r["outcome"] == FAILED]


# Archives delivered already parsed into the register tables -> their staging table.
PARSED_GROUPS = {
    "companies": GROUPS["empresas"],
    "establishments": GROUPS["estabelecimentos"],
    "activities": ["Cnaes"],
    "municipalities": ["Municipios"],
}


def load_line_archives(
    landed: DataFrame,
    lines: DataFrame,
    warehouse: str,
    snapshot: str,
    names: Sequence[str] = LINE_LOADED_ARCHIVES,
    truncate: bool = False,
    checkpoint: bool = True,
) -> list[dict]:
    """Validate the named archives of the snapshot and write the good ones to staging.

    Records are parsed once and, with ``checkpoint``, stored in the session's
    checkpoint folder, so validation and the writes read the same parsed rows
    and a lost executor does not re-run the parse.  Returns the per-archive report.
    """
    wanted = [f"{n}.csv" for n in names]
    records = scan_records(lines.where(F.col("file_name").isin(wanted)))
    if checkpoint:
        records = records.checkpoint(eager=True)
    report = [r.asDict() for r in load_report(landed, lines, snapshot, names, records).collect()]
    by_table: dict[str, list[str]] = {}
    for r in report:
        if r["outcome"] == LOADED:
            by_table.setdefault(r["table_name"], []).append(f"{r['archive']}.csv")
    run_concurrently(
        [
            partial(write_staging, staging_rows(records.where(F.col("file_name").isin(files)), table, snapshot), warehouse, table, truncate)
            for table, files in by_table.items()
        ]
    )
    return report


def load_parsed_tables(
    landed: DataFrame, parsed: dict[str, DataFrame], warehouse: str, snapshot: str, truncate: bool = False
) -> tuple[list[dict], dict[str, int]]:
    """Write the already-parsed register tables of a snapshot whose archives landed.

    A table is written when at least one of its archives landed with exactly
    one member; the written row count is observed during the write itself.
    Returns the per-archive report and rows written per table.
    """
    names = [a for g in PARSED_GROUPS.values() for a in g]
    present = {r["archive"]: r["members"] for r in select_archives(landed, names, snapshot).select("archive", "members").collect()}
    report: list[dict] = []
    writes: dict[str, tuple[DataFrame, Observation]] = {}
    for table, archives in PARSED_GROUPS.items():
        mine = [a for a in archives if a in present]
        good = [a for a in mine if present[a] is not None and len(present[a]) == 1]
        for a in mine:
            ok = a in good
            error = None if ok else f"archive holds {len(present[a] or [])} members, expected exactly one"
            report.append({"archive": a, "table_name": table, "outcome": LOADED if ok else FAILED, "rows": None, "error": error})
        if not good:
            continue
        df = parsed[table]
        if "snapshot" in df.columns:
            df = df.where(F.col("snapshot") == F.lit(snapshot)).drop("snapshot")
        df = df.select(*LAYOUTS[table]).withColumn("snapshot", F.lit(snapshot))
        written = Observation(f"staging_{table}")
        writes[table] = (df.observe(written, F.count(F.lit(1)).alias("rows")), written)
    run_concurrently([partial(write_staging, df, warehouse, table, truncate) for table, (df, _) in writes.items()])
    rows = {table: int(obs.get["rows"]) for table, (_, obs) in writes.items()}
    return report, rows


def load_group(
    landed: DataFrame,
    lines: DataFrame,
    parsed: dict[str, DataFrame],
    warehouse: str,
    snapshot: str,
    names: Sequence[str],
    truncate: bool = False,
) -> tuple[list[dict], list[str]]:
    """Load the named archives that landed in the snapshot; all other staging rows stay.

    Register tables in ``parsed`` are complete whichever of their archives is
    named, and written once.  With ``truncate`` the snapshot's rows are
    replaced in every table with a loaded archive.  Returns one entry per table
    (table_name, numbers of loaded and failed archives, rows written) and the
    failed archives' names.
    """
    create_staging_tables(landed.sparkSession, warehouse)
    selected = select_archives(landed, names, snapshot).withColumn("table_name", route_table(archive_prefix(F.col("archive"))))
    tables = {r["archive"]: r["table_name"] for r in selected.collect()}
    out = {t: {"table_name": t, "loaded": 0, "failed": 0, "rows": 0} for t in tables.values()}
    read = [a for a, t in tables.items() if t not in parsed]
    report = load_line_archives(landed, lines, warehouse, snapshot, read, truncate) if read else []
    for r in report:
        out[r["table_name"]][r["outcome"]] += 1
        out[r["table_name"]]["rows"] += int(r["rows"] or 0)
    for table in {t for t in tables.values() if t in parsed}:
        df = parsed[table]
        if "snapshot" in df.columns:
            df = df.where(F.col("snapshot") == F.lit(snapshot))
        written = Observation(f"group_{table}")
        df = df.select(*LAYOUTS[table], F.lit(snapshot).alias("snapshot")).observe(written, F.count(F.lit(1)).alias("rows"))
        write_staging(df, warehouse, table, truncate)
        out[table].update(loaded=sum(t == table for t in tables.values()), rows=int(written.get["rows"]))
    return list(out.values()), [r["archive"] for r in report if r["outcome"] == FAILED]


def salvage_archives(
    landed: DataFrame, lines: DataFrame, warehouse: str, snapshot: str, names: Sequence[str] = LINE_LOADED_ARCHIVES
) -> DataFrame:
    """Load the good records of archives that fail only for the field counts of some, and set the bad ones aside.

    A record is bad if its number of fields isn't its layout's.  Good ones are
    added to the archive's staging table; bad ones go, with their place in the
    file and their text as it stands, to ``<warehouse>/quarantine``, replacing
    what the snapshot had there.  Archives that load, and archives without
    exactly one member, are left alone.  Returns the bad records.
    """
    spark = landed.sparkSession
    create_staging_tables(spark, warehouse)
    records = scan_records(lines.where(F.col("file_name").isin([f"{n}.csv" for n in names])), with_text=True)
    records = stored(records.withColumn("table_name", file_table(F.col("file_name"))), "records")
    outcomes = archive_outcomes(select_archives(landed, names, snapshot), file_checks(records), ["bad_records", F.size("members").alias("n")])
    hurt = outcomes.where("table_name is not null and n = 1 and bad_records > 0")
    files = [f"{r['archive']}.csv" for r in hurt.select("archive").collect()]
    records = records.where(F.col("file_name").isin(files))
    is_good = F.col("field_count") == _widths()[F.col("table_name")]
    for table in {r[0] for r in records.select("table_name").distinct().collect()}:
        write_staging(staging_rows(records.where(is_good & (F.col("table_name") == F.lit(table))), table, snapshot), warehouse, table)
    bad = records.where(~is_good).select(
        F.regexp_replace("file_name", r"\.csv$", "").alias("archive"), "table_name", "line_number", "field_count", "text"
    )
    path = f"{warehouse.rstrip('/')}/quarantine/snapshot={snapshot}"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def ingest_snapshot(
    landed: DataFrame,
    lines: DataFrame,
    parsed: dict[str, DataFrame],
    warehouse: str,
    snapshot: str | None = None,
    truncate: bool = False,
    checkpoint: bool = True,
) -> IngestResult:
    """Load every archive of one snapshot into staging and report each archive's outcome.

    ``parsed`` maps 'companies', 'establishments', 'activities' and
    'municipalities' to their records (with a ``snapshot`` column for the first
    two); the other archives are parsed from ``lines``.  Failed archives never
    reach staging.  The per-archive report is also stored in the warehouse.
    """
    spark = landed.sparkSession
    chosen = resolve_snapshot(landed, snapshot)
    create_staging_tables(spark, warehouse)
    # The line-parsed archives and the already-parsed tables are independent; load both at once.
    report, (parsed_report, parsed_rows) = run_concurrently(
        [
            partial(load_line_archives, landed, lines, warehouse, chosen, LINE_LOADED_ARCHIVES, truncate, checkpoint),
            partial(load_parsed_tables, landed, parsed, warehouse, chosen, truncate),
        ]
    )
    rows: dict[str, int] = {t: 0 for t in STAGING_TABLES}
    rows.update(parsed_rows)
    for r in report:
        if r["outcome"] == LOADED:
            rows[r["table_name"]] += int(r["rows"])
    report += parsed_report
    report_df = spark.createDataFrame(
        [(r["archive"], r["table_name"], r["outcome"], r["rows"], r["error"]) for r in report],
        "archive string, table_name string, outcome string, rows bigint, error string",
    ).withColumn("snapshot", F.lit(chosen))
    report_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(
        f"{warehouse.rstrip('/')}/ingest_report"
    )
    return IngestResult(chosen, report, rows)


def load_extracted_archives(extracted: DataFrame, warehouse: str, snapshot: str, truncate: bool = False) -> list[dict]:
    """Validate and load archives already unzipped to numbered lines (see ``archive_lines``).

    ``extracted`` has one row per archive: archive, lines_path, status, error.
    All files are parsed once, by the rules of :func:`scan_records`, and stored;
    a file with any record whose field count is not the layout's fails as a
    whole and is not written.  Returns the per-archive report.
    """
    spark = extracted.sparkSession
    archives = extracted.withColumn("table_name", route_table(archive_prefix(F.col("archive")))).collect()
    paths = [a["lines_path"] for a in archives if a["table_name"] and a["status"] != "failed"]
    checks: dict[str, Row] = {}
    if paths:
        records = stored(scan_records(spark.read.parquet(*paths)), "records")
        checks = {c["file_name"]: c for c in file_checks(records).collect()}
    report: list[dict] = []
    good: dict[str, list[str]] = {}
    for a in archives:
        table, name = a["table_name"], f"{a['archive']}.csv"
        check = checks.get(name)
        error = None
        if table is None:
            error = f"unknown archive prefix '{a['archive']}'"
        elif a["status"] == "failed":
            error = a["error"]
        elif check and check["bad_records"]:
            error = f"{check['bad_records']} record(s) with a field count other than {check['width']}"
        elif check:
            good.setdefault(table, []).append(name)
        rows = None if error else check["records"] if check else 0
        report.append({"archive": a["archive"], "table_name": table, "outcome": FAILED if error else LOADED, "rows": rows, "error": error})
    run_concurrently(
        [
            partial(write_staging, staging_rows(records.where(F.col("file_name").isin(files)), table, snapshot), warehouse, table, truncate)
            for table, files in good.items()
        ]
    )
    return report
