"""Jobs that follow the register over time or across its files.

Like all jobs they take ``(spark, source_dir)`` plus keyword parameters and
return a DataFrame; see :mod:`firmstat.plans.jobs` for the raw tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.operators import bundles, companies, history
from firmstat.operators.model import clean_companies, clean_establishments, for_snapshot, typed_establishments
from firmstat.operators.reports import DEFAULT_YEARS
from firmstat.plans.dashboard import dashboard
from firmstat.plans.incremental import Aggregates, advance, movement
from firmstat.plans.jobs import load_model, read_table, registry_export, staging_code_lists, staging_partners, staging_tax_regime
from firmstat.plans.pipeline import export, materialize, snapshot_date
from firmstat.session import new_warehouse, stored, stored_by
from firmstat.sources.landing import resolve_snapshot


def _snapshot(spark: SparkSession, source_dir: str, snapshot: str | None) -> str:
    return resolve_snapshot(read_table(spark, source_dir, "landed_files"), snapshot)


def _companies(spark: SparkSession, source_dir: str, snapshot: str) -> DataFrame:
    return clean_companies(read_table(spark, source_dir, "company_rows"), snapshot)


def _establishments(spark: SparkSession, source_dir: str, snapshot: str) -> DataFrame:
    return clean_establishments(read_table(spark, source_dir, "establishment_rows"), snapshot)


def establishment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which status, activity and place every establishment held from which snapshot until which."""
    return history.establishment_history(typed_establishments(read_table(spark, source_dir, "establishment_rows"), "snapshot"))


def monthly_stock(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, as_of: dt.date | None = None, start: dt.date = dt.date(1996, 1, 1)
) -> DataFrame:
    """Establishments open at the end of every month, per state and sector, without gaps."""
    m = load_model(spark, source_dir, snapshot)
    return history.monthly_stock(m.establishments, m.dim_activity, as_of or snapshot_date(m.snapshot) or dt.date.today(), start)


def lifetime_survival(
    spark: SparkSession, source_dir: str, snapshot: str | None = None, as_of: dt.date | None = None, start: dt.date = dt.date(1990, 1, 1)
) -> DataFrame:
    """Share of establishments surviving each age, per sector, counting open ones only as long as observed."""
    m = load_model(spark, source_dir, snapshot)
    return history.lifetime_survival(m.establishments, m.dim_activity, as_of or snapshot_date(m.snapshot) or dt.date.today(), start)


def activity_bundles(spark: SparkSession, source_dir: str, snapshot: str | None = None, one_in: int = 200) -> DataFrame:
    """Sets of activities that many establishments register together."""
    return bundles.activity_bundles(for_snapshot(read_table(spark, source_dir, "establishment_rows"), snapshot), one_in)


def partner_counts(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Partners per company and age band."""
    return companies.partner_counts(staging_partners(spark, source_dir, snapshot))


def tax_regime_share(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Share of active companies under the simplified tax regime, per state."""
    chosen = _snapshot(spark, source_dir, snapshot)
    return companies.tax_regime_share(_establishments(spark, source_dir, chosen), staging_tax_regime(spark, source_dir, chosen))


def company_profile(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """One wide profile per company, joined from four files that are stored by company first."""
    chosen = _snapshot(spark, source_dir, snapshot)
    files = {
        "companies": _companies(spark, source_dir, chosen),
        "establishments": _establishments(spark, source_dir, chosen).select("company_id", "establishment_id", "status", "start_date"),
        "partners": staging_partners(spark, source_dir, chosen).select("company_id"),
        "tax_regime": staging_tax_regime(spark, source_dir, chosen).select("company_id", "simples_option", "mei_option"),
    }
    return companies.company_profile(*[stored_by(df, "company_id", name) for name, df in files.items()])


def related_companies(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Economic groups: companies tied by ownership, a shared partner or a shared contact e-mail."""
    chosen = _snapshot(spark, source_dir, snapshot)
    return companies.related_companies(
        _companies(spark, source_dir, chosen), _establishments(spark, source_dir, chosen), staging_partners(spark, source_dir, chosen)
    )


def ultimate_owners(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """The people and outside firms at the end of each company's ownership."""
    return companies.ultimate_owners(staging_partners(spark, source_dir, snapshot))


def decoded_register(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> DataFrame:
    """Every establishment beside its company, with codes replaced by their descriptions."""
    chosen = _snapshot(spark, source_dir, snapshot)
    m = load_model(spark, source_dir, chosen)
    rows = for_snapshot(read_table(spark, source_dir, "establishment_rows"), chosen)
    lists = staging_code_lists(spark, source_dir, chosen)
    return companies.decoded_register(
        typed_establishments(rows, "status_reason", "country"), m.companies, m.dim_activity, m.dim_municipality, lists
    )


def dashboard_build(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years: tuple[int, int] = DEFAULT_YEARS,
    as_of: dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the aggregates, then build every dashboard report from what was published."""
    out_dir = out_dir or new_warehouse(spark, "export")
    registry_export(spark, source_dir, as_of, out_dir)
    return dashboard(spark, out_dir, states, sectors, years)


def extended_export(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish the standard aggregates together with partner counts and tax-regime shares; rows per output."""
    warehouse = new_warehouse(spark)
    m = load_model(spark, source_dir)
    as_of = as_of or snapshot_date(m.snapshot)
    model, aggregates = materialize(m, warehouse, as_of)
    aggregates["partner_counts"] = partner_counts(spark, source_dir, m.snapshot)
    aggregates["tax_regime_share"] = companies.tax_regime_share(model.establishments, staging_tax_regime(spark, source_dir, m.snapshot))
    return export(aggregates, model.establishments, out_dir or f"{warehouse}/export", as_of)


def incremental_refresh(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Carry all aggregates through every snapshot by what changed, and report how each one moved.

    ``as_of`` (default: the latest snapshot's date) holds for all snapshots.
    """
    rows = read_table(spark, source_dir, "establishment_rows")
    snapshots = sorted(r[0] for r in rows.select("snapshot").distinct().collect())
    as_of = as_of or snapshot_date(snapshots[-1] if snapshots else None) or dt.date.today()
    state, report = Aggregates(), []
    for snapshot in snapshots:
        after = advance(state, load_model(spark, source_dir, snapshot), as_of)
        moved = [movement(name, df, state.published.get(name)) for name, df in sorted(after.published.items())]
        report.append(stored(reduce(DataFrame.unionByName, moved).select(F.lit(snapshot).alias("snapshot"), "*"), "movement"))
        state = after
    if not report:
        return spark.createDataFrame([], "snapshot string, name string, rows bigint, added bigint, removed bigint")
    return reduce(DataFrame.unionByName, report)
