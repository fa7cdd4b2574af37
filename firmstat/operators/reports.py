"""Dashboard calculations as DataFrame queries over the published aggregates.

Each report takes an aggregate and the filter values it honours (reports obey
different filters on purpose: the map ignores the state filter, capital
ranking looks only at sectors, and so on).  Grouped reports drop groups whose
key is NULL, as a dashboard grouping does; ungrouped totals keep every row.
All windows here run over already-aggregated, calendar- or state-bounded
rows (months of a year range, one row per state, top-k rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmstat.functions.codes import ACTIVE, CLOSED, OTHER_BUCKET
from firmstat.functions.columns import bucket_other, calendar_year, percent, shorten_label, title_case, title_label
from firmstat.operators.aggregates import top_k
from firmstat.operators.filters import filter_dimensions, filter_period

DEFAULT_YEARS = (2006, 2026)
BUCKETS = [ACTIVE, CLOSED, OTHER_BUCKET]


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def reaggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum stored counts to a coarser grain; groups with a NULL key drop, as a dashboard grouping does."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys) if keys else df
    return grouped.agg(*[_sum(m).alias(m) for m in measures])


def moving_average(df: DataFrame, order: str, column: str, rows: int = 12, name: str = "moving_avg") -> DataFrame:
    """Mean of ``column`` over the current and ``rows - 1`` preceding rows (fewer at the start).

    An unpartitioned window: use it only on already-aggregated, bounded input
    (one row per month here).
    """
    trailing = Window.orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(name, F.avg(column).over(trailing))


def share_of_group(df: DataFrame, keys: Sequence[str], column: str, name: str = "pct") -> DataFrame:
    """Each row's ``column`` as a percentage of its group's total (of all rows when ``keys`` is empty)."""
    group = Window.partitionBy(*keys)
    return df.withColumn(name, percent(column, F.sum(column).over(group), False))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a column without NULL or ''."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != F.lit(""))).select(c.alias("value")).distinct().orderBy("value")


def filter_choices(status_counts: DataFrame) -> DataFrame:
    """Sorted distinct non-empty states and sectors: the valid filter choices."""
    states = distinct_values(status_counts, "state").select(F.lit("state").alias("kind"), "value")
    sectors = distinct_values(status_counts, "sector").select(F.lit("sector").alias("kind"), "value")
    return states.unionByName(sectors).orderBy("kind", "value")


def kpi_stock(status_counts: DataFrame, states: Sequence[str] = (), sectors: Sequence[str] = ()) -> DataFrame:
    """Total establishments, active ones and the active percentage (0 when there are none)."""
    rows = filter_dimensions(status_counts, states, sectors)
    totals = rows.agg(
        _sum("establishments").alias("total"),
        F.coalesce(F.sum(F.when(F.col("status") == F.lit(ACTIVE), F.col("establishments"))), F.lit(0))
        .cast("bigint")
        .alias("active"),
    )
    return totals.select("total", "active", percent("active", "total").alias("active_pct"))


def kpi_openings(
    monthly_openings: DataFrame,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years: tuple[int, int] = DEFAULT_YEARS,
    year: int = 2025,
    days: int = 252,
) -> DataFrame:
    """Openings in one year and openings per business day; 0 when the year is outside ``years``."""
    rows = filter_period(filter_dimensions(monthly_openings, states, sectors), "month", years)
    in_year = rows.where(F.year("month") == F.lit(year))
    total = in_year.agg(_sum("openings").alias("openings"))
    return total.select("openings", (F.col("openings") / F.lit(float(days))).alias("per_day"))


def kpi_survival(
    cohort_survival: DataFrame, states: Sequence[str] = (), sectors: Sequence[str] = (), cohort: int = 2016
) -> DataFrame:
    """Share of one opening-year cohort still active, as a ratio of sums; 0 when empty."""
    rows = filter_dimensions(cohort_survival, states, sectors).where(F.col("opening_year") == F.lit(cohort))
    sums = rows.agg(F.sum("active").alias("a"), F.sum("opened").alias("o"))
    return sums.select(percent("a", "o").alias("survival_pct"))


def kpi_panel(
    status_counts: DataFrame,
    monthly_openings: DataFrame,
    cohort_survival: DataFrame,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years: tuple[int, int] = DEFAULT_YEARS,
    year: int = 2025,
    days: int = 252,
    cohort: int = 2016,
) -> DataFrame:
    """The four headline figures in one row, each under the filters its own KPI applies.

    The three inputs are tagged and unioned so that a single global aggregate
    produces the row, with no join between one-row frames.
    """
    stock = filter_dimensions(status_counts, states, sectors).select(
        F.col("establishments").alias("st_total"),
        F.when(F.col("status") == F.lit(ACTIVE), F.col("establishments")).alias("st_active"),
    )
    opens = filter_period(filter_dimensions(monthly_openings, states, sectors), "month", years)
    opens = opens.where(F.year("month") == F.lit(year)).select(F.col("openings").alias("op_openings"))
    survive = filter_dimensions(cohort_survival, states, sectors).where(F.col("opening_year") == F.lit(cohort))
    survive = survive.select(F.col("opened").alias("sv_opened"), F.col("active").alias("sv_active"))
    rows = stock.unionByName(opens, allowMissingColumns=True).unionByName(survive, allowMissingColumns=True)
    sums = rows.agg(
        _sum("st_total").alias("total"),
        _sum("st_active").alias("active"),
        _sum("op_openings").alias("openings"),
        F.sum("sv_opened").alias("sv_opened"),
        F.sum("sv_active").alias("sv_active"),
    )
    return sums.select(
        "total",
        "active",
        percent("active", "total").alias("active_pct"),
        "openings",
        (F.col("openings") / F.lit(float(days))).alias("per_day"),
        percent("sv_active", "sv_opened").alias("survival_pct"),
    )


def openings_trend(
    monthly_openings: DataFrame,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years: tuple[int, int] = DEFAULT_YEARS,
    window: int = 12,
) -> DataFrame:
    """Monthly openings with a trailing ``window``-row moving average, taken after filtering.

    Missing months are skipped rather than counted as zero.  The window is
    unpartitioned but runs over at most one row per month of ``years``.
    """
    rows = filter_period(filter_dimensions(monthly_openings, states, sectors), "month", years)
    monthly = reaggregate(rows, ["month"], ["openings"])
    return moving_average(monthly, "month", "openings", window).orderBy("month")


def net_balance(
    monthly_flows: DataFrame,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years: tuple[int, int] = DEFAULT_YEARS,
) -> DataFrame:
    """Monthly openings, closures and their difference."""
    rows = filter_period(filter_dimensions(monthly_flows, states, sectors), "month", years)
    monthly = reaggregate(rows, ["month"], ["openings", "closures"])
    return monthly.withColumn("net", F.col("openings") - F.col("closures")).orderBy("month")


def sector_breakdown(
    active_by_activity: DataFrame, states: Sequence[str] = (), sectors: Sequence[str] = (), k: int = 30
) -> DataFrame:
    """Active count per sector, or the top ``k`` activities when sectors are selected."""
    rows = filter_dimensions(active_by_activity, states, sectors)
    key = "activity_name" if sectors else "sector"
    grouped = reaggregate(rows, [key], ["active"]).select(F.col(key).alias("label"), "active")
    if sectors:
        return top_k(grouped, [F.col("active").desc(), F.col("label").asc()], k)
    return grouped.orderBy(F.col("active").desc(), F.col("label").asc())


def top_activities(
    active_by_activity: DataFrame, states: Sequence[str] = (), sectors: Sequence[str] = (), k: int = 10, limit: int = 52
) -> DataFrame:
    """Top ``k`` activities by active establishments, with a label shortened in the middle."""
    rows = filter_dimensions(active_by_activity, states, sectors)
    grouped = reaggregate(rows, ["activity_name"], ["active"])
    top = top_k(grouped, [F.col("active").desc(), F.col("activity_name").asc()], k)
    return top.withColumn("label", shorten_label("activity_name", limit))


def top_capital_sectors(median_capital: DataFrame, sectors: Sequence[str] = (), k: int = 10) -> DataFrame:
    """Sectors by median capital of active head offices; not regrouped, so a NULL sector may appear."""
    rows = filter_dimensions(median_capital, (), sectors)
    return top_k(rows, [F.col("median_capital").desc_nulls_last(), F.col("sector").asc_nulls_last()], k)


def active_by_state(status_counts: DataFrame, sectors: Sequence[str] = ()) -> DataFrame:
    """Active establishments per state for the map; the state filter never applies."""
    rows = filter_dimensions(status_counts, (), sectors).where(F.col("status") == F.lit(ACTIVE))
    return reaggregate(rows, ["state"], ["establishments"]).withColumnRenamed("establishments", "active")


def leading_state(active_by_state: DataFrame) -> DataFrame:
    """The state with most active establishments and its share of all states; no row when empty."""
    # One row per state, so the window over all rows stays small.
    shares = share_of_group(active_by_state, [], "active", "share_pct")
    return top_k(shares, [F.col("active").desc(), F.col("state").asc()], 1).select("state", "active", "share_pct")


def top_municipalities(active_by_municipality: DataFrame, states: Sequence[str] = (), k: int = 15) -> DataFrame:
    """Top municipalities by active establishments, labelled ``Name (STATE)``."""
    rows = filter_dimensions(active_by_municipality, states, ())
    grouped = reaggregate(rows, ["municipality_name", "state"], ["active"])
    top = top_k(grouped, [F.col("active").desc(), F.col("municipality_name").asc(), F.col("state").asc()], k)
    return top.withColumn("label", title_label("municipality_name", "state"))


def status_mix(
    status_counts: DataFrame, states: Sequence[str] = (), sectors: Sequence[str] = (), ordered: bool = False
) -> DataFrame:
    """Per state, the shares of active, closed and other establishments.

    With ``ordered``, only states with an active row are kept, each with all
    three buckets (missing ones NULL), ordered by active share ascending.
    """
    rows = filter_dimensions(status_counts, states, sectors).withColumn("bucket", bucket_other("status", [ACTIVE, CLOSED]))
    mix = share_of_group(reaggregate(rows, ["state", "bucket"], ["establishments"]), ["state"], "establishments")
    if not ordered:
        return mix
    leaders = mix.where(F.col("bucket") == F.lit(ACTIVE)).select("state", F.col("pct").alias("_active_pct"))
    grid = leaders.select(
        "state", "_active_pct", F.posexplode(F.array(*[F.lit(b) for b in BUCKETS])).alias("_pos", "bucket")
    )
    full = grid.join(mix, ["state", "bucket"], "left")
    return full.orderBy("_active_pct", "state", "_pos").select("state", "bucket", "establishments", "pct")


def status_mix_pivot(status_mix: DataFrame) -> DataFrame:
    """Bucket shares per state, one column per bucket, one decimal with halves to even."""
    wide = status_mix.groupBy("state").pivot("bucket", BUCKETS).agg(F.avg("pct"))
    return wide.select("state", *[F.bround(F.col(b), 1).alias(b) for b in BUCKETS]).orderBy("state")


def survival_curve(
    cohort_survival: DataFrame,
    states: Sequence[str] = (),
    sectors: Sequence[str] = (),
    years: tuple[int, int] = DEFAULT_YEARS,
    last_cohort: int = 2025,
) -> DataFrame:
    """Opened, still active and active percentage per cohort, cohorts capped at ``last_cohort``."""
    rows = filter_period(filter_dimensions(cohort_survival, states, sectors), "opening_year", years, last_cohort)
    grouped = reaggregate(rows, ["opening_year"], ["opened", "active"])
    return (
        grouped.where(F.col("opened") > 0)
        .withColumn("active_pct", percent("active", "opened", False))
        .orderBy("opening_year")
    )


def half_life_cohort(survival_curve: DataFrame, threshold: float = 50) -> DataFrame:
    """Earliest cohort with at least ``threshold`` percent still active; NULL when none."""
    qualifying = F.when(F.col("active_pct") >= F.lit(float(threshold)), F.col("opening_year"))
    return survival_curve.agg(F.min(qualifying).cast("bigint").alias("opening_year"))


def domain_share(email_domain_ranking: DataFrame, domain: str = "gmail.com") -> DataFrame:
    """One domain's share of the ranking's accounts (not of all e-mails); 0 when absent or empty."""
    sums = email_domain_ranking.agg(
        F.sum(F.when(F.col("domain") == F.lit(domain), F.col("accounts"))).alias("d"),
        F.sum("accounts").alias("t"),
    )
    return sums.select(F.coalesce(percent("d", "t", False), F.lit(0.0)).alias("share_pct"))


def highlights(
    oldest_active_ranked: DataFrame, trade_name_ranking: DataFrame, oldest: int = 8, names: int = 10
) -> DataFrame:
    """Curiosities: the oldest active companies and the most common trade names, rank 1 first."""
    old = oldest_active_ranked.where(F.col("rank") <= F.lit(oldest)).select(
        F.lit("oldest").alias("kind"),
        F.col("rank").cast("int").alias("rank"),
        F.col("legal_name").alias("label"),
        calendar_year("start_date").alias("value"),
        F.col("state"),
    )
    order = [F.col("active").desc(), F.col("trade_name").asc()]
    top = top_k(trade_name_ranking, order, names)
    named = top.select(
        F.lit("trade_name").alias("kind"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        title_case("trade_name").alias("label"),
        F.col("active").cast("bigint").alias("value"),
        F.lit(None).cast("string").alias("state"),
    )
    return old.unionByName(named).orderBy("kind", "rank")


CUBE_KEYS = ["opening_year", "state", "municipality_name", "sector", "status"]


def cube_slice(
    registry_cube: DataFrame, conditions: Mapping[str, object] | None = None, keys: Sequence[str] | None = None
) -> DataFrame:
    """Filter the registry cube by key equality and roll it up on ``keys``.

    Returns all five key columns (those not rolled up on are NULL), the
    establishment count and the active count.  NULL key values form groups.
    """
    conditions = dict(conditions or {})
    keys = list(keys or [])
    unknown = (set(conditions) | set(keys)) - set(CUBE_KEYS)
    if unknown:
        raise ValueError(f"not a cube key: {sorted(unknown)}")
    rows = registry_cube
    for column, value in conditions.items():
        rows = rows.where(F.col(column) == F.lit(value))
    measures = [
        _sum("establishments").alias("establishments"),
        F.coalesce(F.sum(F.when(F.col("status") == F.lit(ACTIVE), F.col("establishments"))), F.lit(0))
        .cast("bigint")
        .alias("active"),
    ]
    rolled = rows.groupBy(*keys).agg(*measures) if keys else rows.agg(*measures)
    types = dict(registry_cube.dtypes)
    out = [F.col(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in CUBE_KEYS]
    return rolled.select(*out, "establishments", "active")
