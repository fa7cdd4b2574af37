"""Runnable jobs: each reads the register's raw tables from a folder and returns a DataFrame.

The raw tables are Parquet files named after the table, in one folder:
``activity_codes``, ``municipality_codes``, ``company_rows``,
``establishment_rows`` (register rows with a ``snapshot`` column),
``source_lines`` (numbered decoded text lines of the load-only archives) and
``landed_files`` (the landing-area listing).

Every job takes ``(spark, source_dir)`` plus keyword parameters with the
published defaults.  ``as_of`` defaults to the date of the chosen snapshot,
so a rerun of an old snapshot gives the same answer it gave when it was new.
Jobs that store tables write under ``warehouse``, by default a fresh folder
under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.operators import aggregates as agg
from firmstat.operators import quality as qc
from firmstat.operators import reports as rep
from firmstat.operators.model import (
    clean_companies as _clean_companies,
    clean_establishments as _clean_establishments,
    dim_activity as _dim_activity,
    dim_municipality as _dim_municipality,
    latest_snapshot,
)
from firmstat.plans.pipeline import (
    MANIFEST_SCHEMA,
    Model,
    build_model,
    export,
    manifest,
    materialize,
    row_counts,
    snapshot_date,
    store_quality,
)
from firmstat.session import checkpoint_root, new_warehouse, run_concurrently, stored
from firmstat.sources import landing
from firmstat.sources import staging as stg
from firmstat.sources.layouts import CODE_LIST_TABLES, LINE_LOADED_ARCHIVES, STAGING_TABLES
from firmstat.sources.records import scan_records
from firmstat.streaming.archive_stream import read_stream_report, start_archive_stream

DEFAULT_YEARS = rep.DEFAULT_YEARS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table of the source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _snapshot(spark: SparkSession, source_dir: str, snapshot: str | None) -> str | None:
    if snapshot is not None:
        return snapshot
    return latest_snapshot(read_table(spark, source_dir, "establishment_rows"))


def _as_of(as_of: dt.date | str | None, snapshot: str | None) -> dt.date | str | None:
    return as_of if as_of is not None else snapshot_date(snapshot)


def load_model(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> Model:
    """Typed tables of one snapshot (default: the latest establishment snapshot)."""
    chosen = _snapshot(spark, source_dir, snapshot)
    return build_model(
        read_table(spark, source_dir, "company_rows"),
        read_table(spark, source_dir, "establishment_rows"),
        read_table(spark, source_dir, "activity_codes"),
        read_table(spark, source_dir, "municipality_codes"),
        chosen,
    )


# ---------------------------------------------------------------- typed model


def dim_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity dimension with division and economic sector."""
    return _dim_activity(read_table(spark, source_dir, "activity_codes"))


def dim_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipality dimension."""
    return _dim_municipality(read_table(spark, source_dir, "municipality_codes"))


def clean_companies(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Typed companies of one snapshot (default: the latest company snapshot)."""
    return _clean_companies(read_table(spark, source_dir, "company_rows"), snapshot)


def clean_establishments(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Typed establishments of one snapshot (default: the latest)."""
    return _clean_establishments(read_table(spark, source_dir, "establishment_rows"), snapshot)


# ---------------------------------------------------------------- aggregates


def monthly_openings(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, as_of=None, start: str = "1990-01-01"
) -> DataFrame:
    """Establishments opened per month, state and sector."""
    m = load_model(spark, source_dir, snapshot)
    return agg.monthly_openings(m.establishments, m.dim_activity, _as_of(as_of, m.snapshot), start)


def status_counts(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Stock of establishments by state, sector and status."""
    m = load_model(spark, source_dir, snapshot)
    return agg.status_counts(m.establishments, m.dim_activity)


def active_by_activity(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Active establishments per state, sector and activity description."""
    m = load_model(spark, source_dir, snapshot)
    return agg.active_by_activity(m.establishments, m.dim_activity)


def monthly_flows(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, as_of=None, start: str = "1996-01-01"
) -> DataFrame:
    """Monthly openings beside closures by state and sector."""
    m = load_model(spark, source_dir, snapshot)
    return agg.monthly_flows(m.establishments, m.dim_activity, _as_of(as_of, m.snapshot), start)


def cohort_survival(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, as_of=None, start: str = "1990-01-01"
) -> DataFrame:
    """Per opening year, state and sector: opened and still active."""
    m = load_model(spark, source_dir, snapshot)
    return agg.cohort_survival(m.establishments, m.dim_activity, _as_of(as_of, m.snapshot), start)


def active_by_municipality(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Active establishments per municipality name and state."""
    m = load_model(spark, source_dir, snapshot)
    return agg.active_by_municipality(m.establishments, m.dim_municipality)


def trade_name_ranking(spark: SparkSession, source_dir: str, snapshot: str | None = None, k: int = 100) -> DataFrame:
    """Most frequent real trade names among active establishments."""
    m = load_model(spark, source_dir, snapshot)
    return agg.trade_name_ranking(m.establishments, k)


def email_domain_ranking(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, min_count: int = 1000, k: int = 25
) -> DataFrame:
    """Most used e-mail domains among active establishments."""
    m = load_model(spark, source_dir, snapshot)
    return agg.email_domain_ranking(m.establishments, min_count, k)


def oldest_active(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, after: str = "1800-01-01", k: int = 20
) -> DataFrame:
    """Earliest-started active head offices."""
    m = load_model(spark, source_dir, snapshot)
    return agg.oldest_active(m.establishments, m.companies, m.dim_activity, after, k)


def median_capital(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Per sector, active head offices with positive capital and their exact median capital."""
    m = load_model(spark, source_dir, snapshot)
    return agg.median_capital(m.establishments, m.companies, m.dim_activity)


def registry_cube(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Counts by opening year, state, municipality, sector and status."""
    m = load_model(spark, source_dir, snapshot)
    return agg.registry_cube(m.establishments, m.dim_activity, m.dim_municipality)


def status_transitions(
    spark: SparkSession, source_dir: str, current: str | None = None, previous: str | None = None
) -> DataFrame:
    """Status changes of establishments between a snapshot and the one before it.

    ``current`` defaults to the latest establishment snapshot and
    ``previous`` to the greatest snapshot before it.  Without an earlier
    snapshot every establishment counts as opened.
    """
    raw = read_table(spark, source_dir, "establishment_rows")
    current = current or latest_snapshot(raw)
    if previous is None:
        previous = latest_snapshot(raw.where(F.col("snapshot") < F.lit(current)))
    now = _clean_establishments(raw, current)
    before = now.limit(0) if previous is None else _clean_establishments(raw, previous)
    return agg.status_transitions(now, before)


# ---------------------------------------------------------------- quality checks


def check_row_counts(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Row count of each typed table."""
    m = load_model(spark, source_dir, snapshot)
    return qc.check_row_counts(m.companies, m.establishments, m.dim_activity, m.dim_municipality)


def check_null_dates(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Percentage of establishments without a usable start date."""
    return qc.check_null_dates(load_model(spark, source_dir, snapshot).establishments)


def check_orphan_codes(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Distinct activity codes missing from the activity list."""
    m = load_model(spark, source_dir, snapshot)
    return qc.check_orphan_codes(m.establishments, m.dim_activity)


def check_status_distribution(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Establishments per status, largest first."""
    return qc.check_status_distribution(load_model(spark, source_dir, snapshot).establishments)


def quality_report(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Run the four checks and store their values in one long table."""
    m = load_model(spark, source_dir, snapshot)
    return store_quality(m, warehouse or new_warehouse(spark))


# ---------------------------------------------------------------- reports


def filter_choices(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Valid state and sector filter choices."""
    return rep.filter_choices(status_counts(spark, source_dir, snapshot))


def kpi_stock(
    spark: SparkSession, source_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years=DEFAULT_YEARS
) -> DataFrame:
    """Total, active and active percentage under the state and sector filters."""
    return rep.kpi_stock(status_counts(spark, source_dir), states, sectors)


def kpi_openings(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    year: int = 2025,
    days: int = 252,
) -> DataFrame:
    """Openings of one year and openings per business day."""
    return rep.kpi_openings(monthly_openings(spark, source_dir), states, sectors, years, year, days)


def kpi_survival(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    cohort: int = 2016,
) -> DataFrame:
    """Share of one opening-year cohort still active."""
    return rep.kpi_survival(cohort_survival(spark, source_dir), states, sectors, cohort)


def kpi_panel(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    year: int = 2025,
    days: int = 252,
    cohort: int = 2016,
) -> DataFrame:
    """The four headline figures in one row."""
    m = load_model(spark, source_dir)
    as_of = snapshot_date(m.snapshot)
    return rep.kpi_panel(
        agg.status_counts(m.establishments, m.dim_activity),
        agg.monthly_openings(m.establishments, m.dim_activity, as_of),
        agg.cohort_survival(m.establishments, m.dim_activity, as_of),
        states,
        sectors,
        years,
        year,
        days,
        cohort,
    )


def openings_trend(
    spark: SparkSession, source_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years=DEFAULT_YEARS
) -> DataFrame:
    """Monthly openings with a trailing twelve-row moving average."""
    return rep.openings_trend(monthly_openings(spark, source_dir), states, sectors, years)


def net_balance(
    spark: SparkSession, source_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years=DEFAULT_YEARS
) -> DataFrame:
    """Monthly openings, closures and their difference."""
    return rep.net_balance(monthly_flows(spark, source_dir), states, sectors, years)


def sector_breakdown(
    spark: SparkSession, source_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years=DEFAULT_YEARS
) -> DataFrame:
    """Active establishments per sector, or top activities within selected sectors."""
    return rep.sector_breakdown(active_by_activity(spark, source_dir), states, sectors)


def top_activities(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    k: int = 10,
) -> DataFrame:
    """Top activities with a shortened display label."""
    return rep.top_activities(active_by_activity(spark, source_dir), states, sectors, k)


def top_capital_sectors(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    k: int = 10,
) -> DataFrame:
    """Sectors ranked by median capital, under the sector filter only."""
    return rep.top_capital_sectors(median_capital(spark, source_dir), sectors, k)


def active_by_state(
    spark: SparkSession, source_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years=DEFAULT_YEARS
) -> DataFrame:
    """Active establishments per state; the state filter is ignored."""
    return rep.active_by_state(status_counts(spark, source_dir), sectors)


def leading_state(
    spark: SparkSession, source_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years=DEFAULT_YEARS
) -> DataFrame:
    """The leading state and its share of active establishments."""
    return rep.leading_state(active_by_state(spark, source_dir, states, sectors))


def top_municipalities(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    k: int = 15,
) -> DataFrame:
    """Top municipalities by active establishments, labelled 'Name (STATE)'."""
    return rep.top_municipalities(active_by_municipality(spark, source_dir), states, k)


def status_mix(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    ordered: bool = False,
) -> DataFrame:
    """Per state, the shares of active, closed and other establishments."""
    return rep.status_mix(status_counts(spark, source_dir), states, sectors, ordered)


def status_mix_pivot(
    spark: SparkSession, source_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years=DEFAULT_YEARS
) -> DataFrame:
    """Status-bucket shares per state, one column per bucket."""
    return rep.status_mix_pivot(status_mix(spark, source_dir, states, sectors))


def survival_curve(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    last_cohort: int = 2025,
) -> DataFrame:
    """Opened, active and active percentage per cohort."""
    return rep.survival_curve(cohort_survival(spark, source_dir), states, sectors, years, last_cohort)


def half_life_cohort(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years=DEFAULT_YEARS,
    threshold: float = 50,
) -> DataFrame:
    """Earliest cohort with at least half still active."""
    return rep.half_life_cohort(survival_curve(spark, source_dir, states, sectors, years), threshold)


def domain_share(
    spark: SparkSession, source_dir: str, domain: str = "gmail.com", min_count: int = 1000, k: int = 25
) -> DataFrame:
    """Share of one domain within the top domain ranking."""
    return rep.domain_share(email_domain_ranking(spark, source_dir, min_count=min_count, k=k), domain)


def highlights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oldest active companies and most common trade names."""
    m = load_model(spark, source_dir)
    ranked = agg.oldest_active_ranked(m.establishments, m.companies, m.dim_activity)
    return rep.highlights(ranked, agg.trade_name_ranking(m.establishments))


def cube_slice(
    spark: SparkSession,
    source_dir: str,
    conditions: Mapping[str, object] | None = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Filter and roll up the registry cube."""
    return rep.cube_slice(registry_cube(spark, source_dir), conditions, keys)


# ---------------------------------------------------------------- landing and loading


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landed_files")


def snapshot_select(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Files of the chosen snapshot folder."""
    return landing.snapshot_select(_landed(spark, source_dir), snapshot)


def shard_select(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, group: str = "refs", name: str | None = None
) -> DataFrame:
    """Archives of a group (or one named archive) that landed in the snapshot."""
    return landing.shard_select(_landed(spark, source_dir), snapshot, group, name)


def file_routing(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Staging table of every zip file of the snapshot."""
    return landing.file_routing(_landed(spark, source_dir), snapshot)


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of every decoded file, fields by position."""
    return scan_records(read_table(spark, source_dir, "source_lines"))


def load_report(
    spark: SparkSession,
    source_dir: str,
    snapshot: str | None = None,
    names: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Per archive: loaded with its record count, or failed with an error.

    With ``strict``, :class:`ArchiveLoadError` is raised once every archive has
    been looked at, if any of them failed.
    """
    report = stg.load_report(
        _landed(spark, source_dir), read_table(spark, source_dir, "source_lines"), snapshot, names or LINE_LOADED_ARCHIVES
    )
    if strict:
        report = stored(report, "load-report")
        _raise_if_failed([r["archive"] for r in report.where(F.col("outcome") == F.lit(stg.FAILED)).collect()])
    return report


def _raise_if_failed(archives: Sequence[str]) -> None:
    if archives:
        raise stg.ArchiveLoadError(archives)


def _line_staging(
    spark: SparkSession, source_dir: str, tables: Sequence[str], snapshot: str | None, warehouse: str | None
) -> tuple[str, str]:
    """Validate the snapshot's line-loaded archives and write the given staging tables."""
    landed = _landed(spark, source_dir)
    chosen = landing.resolve_snapshot(landed, snapshot)
    warehouse = warehouse or new_warehouse(spark)
    stg.create_staging_tables(spark, warehouse)
    lines = read_table(spark, source_dir, "source_lines")
    stg.load_line_archives(landed, lines, warehouse, chosen, stg.archives_of(tables), truncate=True)
    return chosen, warehouse


def staging_partners(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Partner records of the snapshot's loaded archives, as stored in staging."""
    chosen, warehouse = _line_staging(spark, source_dir, ["partners"], snapshot, warehouse)
    return stg.read_staging(spark, warehouse, "partners").where(F.col("snapshot") == F.lit(chosen))


def staging_tax_regime(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Tax-regime records of the snapshot's loaded archive, as stored in staging."""
    chosen, warehouse = _line_staging(spark, source_dir, ["tax_regime"], snapshot, warehouse)
    return stg.read_staging(spark, warehouse, "tax_regime").where(F.col("snapshot") == F.lit(chosen))


def staging_code_lists(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """The four load-only code lists of the snapshot, as stored in their staging tables."""
    chosen, warehouse = _line_staging(spark, source_dir, CODE_LIST_TABLES, snapshot, warehouse)
    frames = [
        stg.read_staging(spark, warehouse, t)
        .where(F.col("snapshot") == F.lit(chosen))
        .select(F.lit(t).alias("table_name"), "code", "description", "snapshot")
        for t in CODE_LIST_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staging_load(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, truncate: bool = False
) -> DataFrame:
    """Write company and establishment rows to staging partitioned by snapshot; rows per table and snapshot."""
    return stg.staging_load(
        read_table(spark, source_dir, "company_rows"),
        read_table(spark, source_dir, "establishment_rows"),
        warehouse or new_warehouse(spark),
        truncate,
    )


def _parsed_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "companies": read_table(spark, source_dir, "company_rows"),
        "establishments": read_table(spark, source_dir, "establishment_rows"),
        "activities": read_table(spark, source_dir, "activity_codes"),
        "municipalities": read_table(spark, source_dir, "municipality_codes"),
    }


def group_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    snapshot: str | None = None,
    group: str = "refs",
    name: str | None = None,
    truncate: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load one group of archives, or the one called ``name``, beside what staging already holds.

    One row per staging table: archives loaded and failed, and rows written.
    With ``strict``, :class:`ArchiveLoadError` is raised after all writes if
    any archive failed.
    """
    landed = _landed(spark, source_dir)
    chosen = landing.resolve_snapshot(landed, snapshot)
    rows, failed = stg.load_group(
        landed,
        read_table(spark, source_dir, "source_lines"),
        _parsed_tables(spark, source_dir),
        warehouse or new_warehouse(spark),
        chosen,
        landing.expected_archives(group, name),
        truncate,
    )
    if strict:
        _raise_if_failed(failed)
    return spark.createDataFrame([tuple(r.values()) for r in rows], "table_name string, loaded bigint, failed bigint, rows bigint")


def salvage_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    snapshot: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Load the good records of archives that a few bad ones keep out of staging; the bad ones, set aside."""
    landed = _landed(spark, source_dir)
    chosen = landing.resolve_snapshot(landed, snapshot)
    lines = read_table(spark, source_dir, "source_lines")
    return stg.salvage_archives(landed, lines, warehouse or new_warehouse(spark), chosen, names or LINE_LOADED_ARCHIVES)


def _ingest(spark, source_dir, warehouse, snapshot, truncate) -> stg.IngestResult:
    return stg.ingest_snapshot(
        _landed(spark, source_dir),
        read_table(spark, source_dir, "source_lines"),
        _parsed_tables(spark, source_dir),
        warehouse,
        snapshot,
        truncate,
    )


def registry_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    snapshot: str | None = None,
    truncate: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Ingest one snapshot into the ten staging tables; rows written per table.

    The per-archive report is stored beside staging.  With ``strict``, the run
    raises :class:`ArchiveLoadError` at the end when any archive failed, after
    every good archive has been loaded.
    """
    warehouse = warehouse or new_warehouse(spark)
    result = _ingest(spark, source_dir, warehouse, snapshot, truncate)
    if strict:
        _raise_if_failed(result.failed)
    return spark.createDataFrame([(t, result.rows[t]) for t in STAGING_TABLES], "table_name string, rows bigint")


def ingest_landing(
    spark: SparkSession,
    landing_root: str,
    warehouse: str,
    snapshot: str | None = None,
    truncate: bool = False,
    strict: bool = False,
    group: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Ingest one snapshot straight from a landing folder of zip archives.

    Lists ``<landing_root>/<snapshot>/*.zip`` without reading content, picks
    the snapshot (the latest by default) and the archives of all groups, of
    one ``group``, or just the one called ``name``,
    unzips each on its own task into ``<warehouse>/extracted/<snapshot>``
    (reusing files extracted by an earlier run), then validates and loads
    every archive into staging.  Returns the per-archive report; with
    ``strict``, raises :class:`ArchiveLoadError` at the end when any archive
    failed.
    """
    from firmstat.sources.archives import archive_lines
    from firmstat.sources.layouts import GROUPS

    checkpoint_root(spark)
    listing = landing.list_landing(spark, landing_root)
    chosen = landing.resolve_snapshot(listing, snapshot)
    names = [n for g in ([group] if group or name else GROUPS) for n in landing.expected_archives(g, name)]
    archives = landing.with_location(listing).where(
        (F.col("snapshot") == F.lit(chosen)) & F.col("file_name").isin([f"{n}.zip" for n in names])
    )
    archives = archives.select(F.regexp_replace("file_name", r"\.zip$", "").alias("archive"), "path")
    extracted = archive_lines(archives, f"{warehouse.rstrip('/')}/extracted/{chosen}")
    stg.create_staging_tables(spark, warehouse)
    report = stg.load_extracted_archives(extracted, warehouse, chosen, truncate)
    failed = [r["archive"] for r in report if r["outcome"] == stg.FAILED]
    if strict and failed:
        raise stg.ArchiveLoadError(failed)
    return spark.createDataFrame(
        [(r["archive"], r["table_name"], r["outcome"], r["rows"], r["error"]) for r in report],
        "archive string, table_name string, outcome string, rows bigint, error string",
    )


# ---------------------------------------------------------------- rebuild and publish


def registry_transform(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    snapshot: str | None = None,
    as_of=None,
) -> DataFrame:
    """Rebuild and store the typed model and all eleven aggregates; rows per stored table."""
    warehouse = warehouse or new_warehouse(spark)
    m = load_model(spark, source_dir, snapshot)
    stored, aggregates = materialize(m, warehouse, _as_of(as_of, m.snapshot))
    return row_counts({**stored.as_dict(), **aggregates})


def _export_date(as_of, snapshot: str | None) -> dt.date | None:
    value = _as_of(as_of, snapshot)
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def export_manifest(
    spark: SparkSession,
    source_dir: str,
    as_of=None,
    label: str | None = None,
    out_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """The manifest of a publication, also written as JSON under ``out_dir``.

    The typed model is stored first and the aggregates are counted from it,
    so the raw text is parsed once.
    """
    warehouse = warehouse or new_warehouse(spark)
    m = load_model(spark, source_dir)
    export_date = _export_date(as_of, m.snapshot)
    stored, aggregates = materialize(m, warehouse, export_date)
    out_dir = out_dir or f"{warehouse.rstrip('/')}/export"
    manifest(aggregates, stored.establishments, export_date, label).coalesce(1).write.mode("overwrite").json(
        f"{out_dir.rstrip('/')}/manifest"
    )
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{out_dir.rstrip('/')}/manifest")


def registry_export(
    spark: SparkSession, source_dir: str, as_of=None, out_dir: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Publish every aggregate as its own Parquet output, then the manifest; rows per output.

    The typed model and aggregates are rebuilt in ``warehouse`` first, then
    published to ``out_dir``.
    """
    warehouse = warehouse or new_warehouse(spark)
    m = load_model(spark, source_dir)
    export_date = _export_date(as_of, m.snapshot)
    stored, aggregates = materialize(m, warehouse, export_date)
    return export(aggregates, stored.establishments, out_dir or f"{warehouse.rstrip('/')}/export", export_date)


def _rebuild_and_publish(spark: SparkSession, warehouse: str, chosen: str, as_of=None) -> DataFrame:
    """Rebuild the typed model and aggregates from staging, check quality and publish; the manifest."""
    staged = {t: stg.read_staging(spark, warehouse, t) for t in ("companies", "establishments", "activities", "municipalities")}
    act_rows = staged["activities"].where(F.col("snapshot") == F.lit(chosen)).select("code", "description")
    mun_rows = staged["municipalities"].where(F.col("snapshot") == F.lit(chosen)).select("code", "description")
    m = build_model(staged["companies"], staged["establishments"], act_rows, mun_rows, chosen)
    export_date = _export_date(as_of, chosen)
    stored, aggregates = materialize(m, f"{warehouse}/marts", export_date)
    out_dir = f"{warehouse}/export"
    # Quality checks and the publication both read the stored tables; run them side by side.
    run_concurrently(
        [
            partial(store_quality, stored, f"{warehouse}/marts"),
            partial(export, aggregates, stored.establishments, out_dir, export_date, chosen),
        ]
    )
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{out_dir}/manifest")


def monthly_refresh(
    spark: SparkSession,
    source_dir: str,
    snapshot: str | None = None,
    as_of=None,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the snapshot, rebuild model and aggregates, check quality, export; the manifest row.

    The typed model is rebuilt from what was written to staging.  With
    ``strict``, archive failures raise :class:`ArchiveLoadError` once
    everything else has been published.
    """
    warehouse = warehouse or new_warehouse(spark)
    result = _ingest(spark, source_dir, warehouse, snapshot, truncate=True)
    manifest_row = _rebuild_and_publish(spark, warehouse, result.snapshot, as_of)
    if strict and result.failed:
        raise stg.ArchiveLoadError(result.failed)
    return manifest_row


def refresh_from_landing(
    spark: SparkSession,
    landing_root: str,
    warehouse: str,
    snapshot: str | None = None,
    as_of=None,
    strict: bool = False,
) -> DataFrame:
    """The monthly refresh straight from a landing folder of zip archives; the manifest row.

    Extracts and loads every archive of the snapshot (:func:`ingest_landing`,
    replacing the snapshot's staging partitions), rebuilds the typed model and
    aggregates from staging, stores the quality report and publishes the
    exports and manifest under ``warehouse``.  With ``strict``, archive
    failures raise :class:`ArchiveLoadError` once everything else is done.
    """
    chosen = landing.resolve_snapshot(landing.list_landing(spark, landing_root), snapshot)
    report = ingest_landing(spark, landing_root, warehouse, chosen, truncate=True)
    failed = [r["archive"] for r in report.where(F.col("outcome") == F.lit(stg.FAILED)).select("archive").collect()]
    manifest_row = _rebuild_and_publish(spark, warehouse, chosen, as_of)
    if strict and failed:
        raise stg.ArchiveLoadError(failed)
    return manifest_row


# ---------------------------------------------------------------- streaming


def archive_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    listing_path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest archives as their listing rows arrive; the per-(snapshot, archive) outcome.

    Runs the stream until everything listed so far is processed.  Listing
    rows are read from ``listing_path`` (default: the source folder's
    ``landed_files``); rerunning with the same ``warehouse`` resumes from the
    stream's checkpoint and loads only archives not seen before.
    """
    checkpoint_root(spark)
    warehouse = warehouse or new_warehouse(spark)
    listing = listing_path or f"{source_dir.rstrip('/')}/landed_files*.parquet"
    query = start_archive_stream(
        spark,
        listing,
        read_table(spark, source_dir, "source_lines"),
        warehouse,
        f"{warehouse.rstrip('/')}/stream/checkpoint",
        files_per_batch,
    )
    query.awaitTermination()
    return read_stream_report(spark, warehouse)
