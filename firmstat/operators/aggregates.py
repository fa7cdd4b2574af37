"""The eleven published aggregates of the register, plus their building blocks.

Inputs are the typed tables of :mod:`firmstat.operators.model`: ``est``
(establishments), ``co`` (companies), ``act`` (activity dimension) and
``mun`` (municipality dimension).  NULL is an ordinary group key in every
aggregate.  Counting aggregates run as partial (map-side) plus final hash
aggregation, so a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmstat.functions.codes import ACTIVE, CLOSED
from firmstat.functions.columns import calendar_year, email_domain, month_start, normalize_name
from firmstat.operators.filters import (
    filter_date_window,
    filter_has_email,
    filter_real_names,
    filter_status,
)
from firmstat.operators.joins import join_companies, join_dim_inner, join_dim_left
from firmstat.session import stored

DateLike = dt.date | str

# First days that openings and cohorts, and flows, are counted from by default.
OPENINGS_FROM = "1990-01-01"
FLOWS_FROM = "1996-01-01"


def _date(value: DateLike) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _as_of(as_of: DateLike | None) -> Column:
    return F.current_date() if as_of is None else _date(as_of)


def group_count(df: DataFrame, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Row count per group (NULL is an ordinary key), as a partial plus final aggregation."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _sectors(act: DataFrame) -> DataFrame:
    return act.select("activity_code", "sector")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in a total order (planned as a bounded per-task heap, then a merge)."""
    return df.orderBy(*order).limit(k)


def monthly_openings(
    est: DataFrame, act: DataFrame, as_of: DateLike | None = None, start: DateLike = OPENINGS_FROM
) -> DataFrame:
    """Establishments started per month, state and sector, whatever their current status."""
    opened = filter_date_window(est, "start_date", start, as_of)
    joined = join_dim_left(opened.select("start_date", "state", "activity_code"), _sectors(act), "activity_code")
    return group_count(joined, [month_start("start_date").alias("month"), "state", "sector"], "openings")


def status_counts(est: DataFrame, act: DataFrame) -> DataFrame:
    """Current stock of establishments by state, sector and status; sums to the fact count."""
    joined = join_dim_left(est.select("state", "status", "activity_code"), _sectors(act), "activity_code")
    return group_count(joined, ["state", "sector", "status"], "establishments")


def active_by_activity(est: DataFrame, act: DataFrame) -> DataFrame:
    """Active establishments per state, sector and activity description; unknown codes drop."""
    active = filter_status(est, ACTIVE).select("state", "activity_code")
    joined = join_dim_inner(active, act.select("activity_code", "sector", "activity_name"), "activity_code")
    return group_count(joined, ["state", "sector", "activity_name"], "active")


def monthly_flows(
    est: DataFrame, act: DataFrame, as_of: DateLike | None = None, start: DateLike = FLOWS_FROM
) -> DataFrame:
    """Monthly openings beside closures (status Baixada, by status date) per state and sector.

    Equivalent to a full outer join of the two grouped counts on (month, state,
    sector), where NULL keys never pair, but computed in one scan and one
    shuffle: each row emits its opening and closure events, and groups with a
    NULL state or sector are additionally keyed by the event side so they stay
    apart as the outer join would keep them.
    """
    lo, hi = _date(start), _as_of(as_of)
    joined = join_dim_left(
        est.select("start_date", "status", "status_date", "state", "activity_code"), _sectors(act), "activity_code"
    )
    opening = F.when(
        F.col("start_date").between(lo, hi),
        F.struct(month_start("start_date").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")),
    )
    closure = F.when(
        (F.col("status") == F.lit(CLOSED)) & F.col("status_date").between(lo, hi),
        F.struct(month_start("status_date").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")),
    )
    events = (
        joined.select("state", "sector", F.explode(F.array(opening, closure)).alias("e"))
        .where(F.col("e").isNotNull())
        .select("state", "sector", "e.month", "e.o", "e.c")
    )
    unpaired_side = F.when(F.col("state").isNull() | F.col("sector").isNull(), F.col("o"))
    return (
        events.groupBy("month", "state", "sector", unpaired_side.alias("side"))
        .agg(F.sum("o").cast("bigint").alias("openings"), F.sum("c").cast("bigint").alias("closures"))
        .select("month", "state", "sector", "openings", "closures")
    )


def cohort_survival(
    est: DataFrame, act: DataFrame, as_of: DateLike | None = None, start: DateLike = OPENINGS_FROM
) -> DataFrame:
    """Per opening year, state and sector: how many opened and how many are active now."""
    opened = filter_date_window(est, "start_date", start, as_of)
    joined = join_dim_left(opened.select("start_date", "state", "status", "activity_code"), _sectors(act), "activity_code")
    return joined.groupBy(calendar_year("start_date").alias("opening_year"), "state", "sector").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(F.col("status") == F.lit(ACTIVE)).alias("active"),
    )


def active_by_municipality(est: DataFrame, mun: DataFrame) -> DataFrame:
    """Active establishments per municipality name and state; unknown codes drop."""
    active = filter_status(est, ACTIVE).select("state", "municipality_code")
    joined = join_dim_inner(active, mun.select("municipality_code", "municipality_name"), "municipality_code")
    return group_count(joined, ["municipality_name", "state"], "active")


def trade_name_counts(est: DataFrame) -> DataFrame:
    """Active establishments per real trade name, upper-cased."""
    names = filter_real_names(filter_status(est, ACTIVE), "trade_name")
    return group_count(names, [normalize_name("trade_name").alias("trade_name")], "active")


def top_trade_names(counted: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent of :func:`trade_name_counts`."""
    return top_k(counted, [F.col("active").desc(), F.col("trade_name").asc()], k)


def trade_name_ranking(est: DataFrame, k: int = 100) -> DataFrame:
    """Most frequent real trade names among active establishments, upper-cased."""
    return top_trade_names(trade_name_counts(est), k)


def email_domain_counts(est: DataFrame) -> DataFrame:
    """Active establishments (rows, not addresses) per e-mail domain."""
    mails = filter_has_email(filter_status(est, ACTIVE), "email")
    return group_count(mails, [email_domain("email").alias("domain")], "accounts")


def top_email_domains(counted: DataFrame, min_count: int = 1000, k: int = 25) -> DataFrame:
    """The ``k`` most used of :func:`email_domain_counts` above ``min_count``."""
    return top_k(counted.where(F.col("accounts") > F.lit(min_count)), [F.col("accounts").desc(), F.col("domain").asc()], k)


def email_domain_ranking(est: DataFrame, min_count: int = 1000, k: int = 25) -> DataFrame:
    """Most used e-mail domains of active establishments, above ``min_count``."""
    return top_email_domains(email_domain_counts(est), min_count, k)


def _active_head_offices(est: DataFrame) -> DataFrame:
    return filter_status(est, ACTIVE, head_office=True)


OLDEST_ORDER = ["start_date", "establishment_id", "legal_name", "state", "sector"]


def oldest_active_ranked(
    est: DataFrame, co: DataFrame, act: DataFrame, after: DateLike = "1800-01-01", k: int = 20
) -> DataFrame:
    """:func:`oldest_active` with its 1-based ``rank`` in the published order."""
    heads = filter_date_window(_active_head_offices(est), "start_date", after, strict_lower=True).select(
        "establishment_id", "company_id", "start_date", "state", "activity_code"
    )
    with_company = join_companies(heads, co, ["legal_name"])
    joined = join_dim_left(with_company, _sectors(act), "activity_code")
    order = [F.col(c).asc_nulls_last() for c in OLDEST_ORDER]
    first = top_k(joined.select("legal_name", "start_date", "state", "sector", "establishment_id"), order, k)
    # The window runs over at most k rows, after the top-k has been taken.
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def oldest_active(
    est: DataFrame, co: DataFrame, act: DataFrame, after: DateLike = "1800-01-01", k: int = 20
) -> DataFrame:
    """Earliest-started active head offices with legal name, start date, state and sector."""
    ranked = oldest_active_ranked(est, co, act, after, k)
    return ranked.orderBy("rank").select("legal_name", "start_date", "state", "sector")


# Histogram resolution of the exact median: coarse buckets per doubling of the value, and fine
# buckets per coarse bucket.
MEDIAN_BUCKETS_PER_OCTAVE = 64
MEDIAN_FINE_PER_BUCKET = 4096


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "median", count_out: str = "count"
) -> DataFrame:
    """Exact continuous median of a positive ``value`` per group, without one task per group.

    The mean of the two middle values for an even count, as a continuous
    quantile at 0.5; ``count_out`` is the group's row count.  A plain
    ``percentile`` keeps every distinct value of a group in one final buffer.
    Here values are counted per (group, value), then located in two levels of
    log-scale buckets: running sums over a group's coarse buckets (a few
    thousand at most) find the one or two holding the middle ranks, running
    sums over the fine buckets inside those (4096 each) narrow it down, and
    only the distinct values of at most two fine buckets, a band about
    0.0003% wide, are ranked.  Non-positive and NULL values must be filtered
    by the caller.
    """
    keys = list(keys)
    fine = F.floor(F.log2(F.col(value)) * F.lit(MEDIAN_BUCKETS_PER_OCTAVE * MEDIAN_FINE_PER_BUCKET))
    vals = (
        df.groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b2", fine)
        .withColumn("_b1", F.floor(F.col("_b2") / F.lit(MEDIAN_FINE_PER_BUCKET)))
    )
    # Three steps below read these counts; stored, what they come from runs once.
    vals = stored(vals, "value-counts")

    def holds(rank: str) -> Column:
        return (F.col(rank) > F.col("_before")) & (F.col(rank) <= F.col("_upto"))

    def matching(left: DataFrame, right: DataFrame, extra: str) -> DataFrame:
        # Null-safe key equality (NULL is an ordinary group) plus one bucket column.
        aliases = {c: f"_key_{i}" for i, c in enumerate(keys)}
        right = right.select(*[F.col(c).alias(a) for c, a in aliases.items()], *[c for c in right.columns if c not in keys])
        right = right.withColumnRenamed(extra, f"_match{extra}")
        cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in aliases.items()] + [F.col(extra) == F.col(f"_match{extra}")]
        joined = left.join(right, cond, "inner")
        return joined.drop(*aliases.values(), f"_match{extra}")

    # Coarse buckets: running totals per group, keep those holding a middle rank.
    group = Window.partitionBy(*keys)
    coarse = vals.groupBy(*keys, "_b1").agg(F.sum("_n").alias("_bn"))
    coarse = (
        coarse.withColumn("_upto", F.sum("_bn").over(group.orderBy("_b1").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("_bn").over(group))
        .withColumn("_before", F.col("_upto") - F.col("_bn"))
        .withColumn("_r1", F.floor((F.col("_total") + 1) / 2))
        .withColumn("_r2", F.floor(F.col("_total") / 2) + 1)
        .where(holds("_r1") | holds("_r2"))
        .select(*keys, "_b1", F.col("_before").alias("_base"), "_total", "_r1", "_r2")
    )
    # Fine buckets inside the chosen coarse ones; a few rows per group, so the joins broadcast at runtime.
    inner = matching(vals, coarse, "_b1")
    within = Window.partitionBy(*keys, "_b1").orderBy("_b2").rowsBetween(Window.unboundedPreceding, 0)
    fine_buckets = (
        inner.groupBy(*keys, "_b1", "_b2", "_base", "_total", "_r1", "_r2")
        .agg(F.sum("_n").alias("_bn"))
        .withColumn("_upto", F.col("_base") + F.sum("_bn").over(within))
        .withColumn("_before", F.col("_upto") - F.col("_bn"))
        .where(holds("_r1") | holds("_r2"))
        .select(*keys, "_b2", "_before", "_total", "_r1", "_r2")
    )
    picked = matching(vals.drop("_b1"), fine_buckets, "_b2")
    in_bucket = Window.partitionBy(*keys, "_b2").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = picked.withColumn("_upto", F.col("_before") + F.sum("_n").over(in_bucket)).withColumn(
        "_from", F.col("_upto") - F.col("_n")
    )

    def value_at(rank: str) -> Column:
        return F.when((F.col(rank) > F.col("_from")) & (F.col(rank) <= F.col("_upto")), F.col(value))

    mids = picked.groupBy(*keys).agg(
        F.max(value_at("_r1")).alias("_v1"), F.max(value_at("_r2")).alias("_v2"), F.max("_total").alias("_total")
    )
    median = F.col("_v1") + (F.col("_v2") - F.col("_v1")) * F.lit(0.5)
    return mids.select(*keys, F.col("_total").alias(count_out), median.alias(out))


def median_capital(est: DataFrame, co: DataFrame, act: DataFrame) -> DataFrame:
    """Per sector: active head offices with positive capital and their exact median capital, rounded."""
    heads = _active_head_offices(est).select("company_id", "activity_code")
    capital = co.where(F.col("capital") > 0)
    joined = join_dim_left(join_companies(heads, capital, ["capital"]), _sectors(act), "activity_code")
    medians = exact_median(joined.select("sector", "capital"), ["sector"], "capital", "median", "companies")
    return medians.select("sector", "companies", F.round("median", 0).alias("median_capital"))


def registry_cube(est: DataFrame, act: DataFrame, mun: DataFrame) -> DataFrame:
    """Counts at the grain of opening year, state, municipality, sector and status; no date cut."""
    base = est.select("start_date", "state", "status", "activity_code", "municipality_code")
    with_sector = join_dim_left(base, _sectors(act), "activity_code")
    joined = join_dim_inner(with_sector, mun.select("municipality_code", "municipality_name"), "municipality_code")
    keys = [calendar_year("start_date").alias("opening_year"), "state", "municipality_name", "sector", "status"]
    return group_count(joined, keys, "establishments")


def status_transitions(current: DataFrame, previous: DataFrame) -> DataFrame:
    """How establishments moved between two snapshots' statuses.

    ``current`` and ``previous`` are typed establishments of two snapshots.
    Each side is first reduced to one status per establishment (repeated
    loads of the same row collapse; differing repeats keep the greatest
    status), then the two are aligned by establishment.  Returns one row per
    (change, previous_status, current_status) with the establishment count,
    where change is 'opened' (only in the current snapshot), 'gone' (only in
    the previous one), 'same' or 'changed' (NULL statuses compare equal).

    Both reductions hash-partition on establishment_id, so the full outer
    join reuses that partitioning and shuffles nothing more; the final
    grouping is a partial plus final aggregation.
    """

    def per_establishment(df: DataFrame, name: str) -> DataFrame:
        keyed = df.where(F.col("establishment_id").isNotNull())
        return keyed.groupBy("establishment_id").agg(F.max("status").alias(name), F.lit(True).alias(f"{name}_seen"))

    cur = per_establishment(current, "current_status")
    prev = per_establishment(previous, "previous_status")
    both = cur.join(prev, "establishment_id", "full")
    change = (
        F.when(F.col("previous_status_seen").isNull(), F.lit("opened"))
        .when(F.col("current_status_seen").isNull(), F.lit("gone"))
        .when(F.col("previous_status").eqNullSafe(F.col("current_status")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return group_count(both, [change.alias("change"), "previous_status", "current_status"], "establishments")


AGGREGATE_NAMES = [
    "monthly_openings",
    "status_counts",
    "active_by_activity",
    "monthly_flows",
    "cohort_survival",
    "active_by_municipality",
    "trade_name_ranking",
    "email_domain_ranking",
    "oldest_active",
    "median_capital",
    "registry_cube",
]


def build_aggregates(
    est: DataFrame, co: DataFrame, act: DataFrame, mun: DataFrame, as_of: DateLike | None = None
) -> dict[str, DataFrame]:
    """All eleven aggregates with default parameters and one shared ``as_of``."""
    return {
        "monthly_openings": monthly_openings(est, act, as_of),
        "status_counts": status_counts(est, act),
        "active_by_activity": active_by_activity(est, act),
        "monthly_flows": monthly_flows(est, act, as_of),
        "cohort_survival": cohort_survival(est, act, as_of),
        "active_by_municipality": active_by_municipality(est, mun),
        "trade_name_ranking": trade_name_ranking(est),
        "email_domain_ranking": email_domain_ranking(est),
        "oldest_active": oldest_active(est, co, act),
        "median_capital": median_capital(est, co, act),
        "registry_cube": registry_cube(est, act, mun),
    }
