"""Carrying the stored aggregates from one snapshot to the next by what changed.

From one month to the next only a small part of the register changes.  So the
rows that came and those that went are found first, in one comparison of the
two snapshots; the counts behind the aggregates are formed for these rows
alone and added to, or taken from, the stored ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.operators import aggregates as agg
from firmstat.plans.pipeline import Model
from firmstat.session import run_concurrently, stored

# What the counts depend on.
FACTS = ["status", "status_date", "start_date", "activity_code", "state", "municipality_code", "trade_name", "email"]
# The numbers of each stored count table; its other columns are keys.
MEASURES = {
    "monthly_openings": ["openings"],
    "status_counts": ["establishments"],
    "active_by_activity": ["active"],
    "monthly_flows": ["openings", "closures"],
    "cohort_survival": ["opened", "active"],
    "active_by_municipality": ["active"],
    "trade_name_ranking": ["active"],
    "email_domain_ranking": ["accounts"],
    "registry_cube": ["establishments"],
}
# Aggregates that show only the top of what is counted.
PUBLISH = {"trade_name_ranking": agg.top_trade_names, "email_domain_ranking": agg.top_email_domains}


@dataclass
class Aggregates:
    """The stored state after one snapshot; empty before the first."""

    establishments: DataFrame | None = None
    companies: DataFrame | None = None
    counts: dict[str, DataFrame] = field(default_factory=dict)
    published: dict[str, DataFrame] = field(default_factory=dict)


def _counts(est: DataFrame, m: Model, as_of: dt.date) -> dict[str, DataFrame]:
    act, mun = m.dim_activity, m.dim_municipality
    return {
        "monthly_openings": agg.monthly_openings(est, act, as_of),
        "status_counts": agg.status_counts(est, act),
        "active_by_activity": agg.active_by_activity(est, act),
        "monthly_flows": agg.monthly_flows(est, act, as_of),
        "cohort_survival": agg.cohort_survival(est, act, as_of),
        "active_by_municipality": agg.active_by_municipality(est, mun),
        "trade_name_ranking": agg.trade_name_counts(est),
        "email_domain_ranking": agg.email_domain_counts(est),
        "registry_cube": agg.registry_cube(est, act, mun),
    }


def signed_difference(after: DataFrame, before: DataFrame | None) -> DataFrame:
    """The rows that differ with ``times``: how often more (or, negative, less often) they occur in ``after``."""
    columns = after.columns
    both = after.withColumn("times", F.lit(1))
    if before is not None:
        both = both.unionByName(before.select(*columns, F.lit(-1).alias("times")))
    return both.groupBy(*columns).agg(F.sum("times").alias("times")).where("times != 0")


def _repeated(changes: DataFrame, sign: int) -> DataFrame:
    """The rows that came (sign 1) or went (-1), each as often as it did."""
    rows = changes.where(F.col("times") * sign > 0)
    return rows.withColumn("times", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times") * sign))).drop("times")


def _carried(name: str, before: DataFrame | None, came: DataFrame, went: DataFrame) -> DataFrame:
    """Stored counts plus those of the rows that came, minus those of the rows that went."""
    measures = MEASURES[name]
    keys = [c for c in came.columns if c not in measures]
    minus = went.select(*keys, *[(-F.col(c)).alias(c) for c in measures])
    parts = [came, minus] + ([before] if before is not None else [])
    rows = reduce(DataFrame.unionByName, parts)
    if name == "monthly_flows":
        # Openings and closures with a NULL key stand in rows of their own.
        keys = [*keys, F.when(F.col("state").isNull() | F.col("sector").isNull(), F.col("openings") != 0).alias("side")]
    summed = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
    changed = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in measures])
    return summed.where(changed).select(*came.columns)


def advance(state: Aggregates, m: Model, as_of: dt.date) -> Aggregates:
    """All eleven aggregates for the snapshot ``m``, from those of the snapshot before.

    ``as_of`` and both code lists must be the same for every step.  The oldest
    companies and the median capital depend on companies as well as
    establishments; they are rebuilt, and only if either changed.  The same
    snapshot again changes nothing.
    """
    est, co = run_concurrently([lambda: stored(m.establishments, "establishments"), lambda: stored(m.companies, "companies")])
    facts_before = None if state.establishments is None else state.establishments.select(*FACTS)
    changes = stored(signed_difference(est.select(*FACTS), facts_before), "changes")
    came, went = _counts(_repeated(changes, 1), m, as_of), _counts(_repeated(changes, -1), m, as_of)
    counts = {
        name: (lambda name=name: stored(_carried(name, state.counts.get(name), came[name], went[name]), name)) for name in MEASURES
    }
    counts = dict(zip(counts, run_concurrently(counts.values())))
    published = {name: PUBLISH[name](df) if name in PUBLISH else df for name, df in counts.items()}
    offices = ["establishment_id", "company_id", "is_head_office", "status", "start_date", "state", "activity_code"]
    same = state.published and all(
        signed_difference(now, before).isEmpty()
        for now, before in ((est.select(offices), state.establishments.select(offices)), (co, state.companies))
    )
    if same:
        published |= {name: state.published[name] for name in ("oldest_active", "median_capital")}
    else:
        published["oldest_active"] = stored(agg.oldest_active(est, co, m.dim_activity), "oldest_active")
        published["median_capital"] = stored(agg.median_capital(est, co, m.dim_activity), "median_capital")
    return Aggregates(est, co, counts, published)


def movement(name: str, after: DataFrame, before: DataFrame | None) -> DataFrame:
    """One row: the aggregate's name, its rows now, and how many came and went."""
    both = after.withColumns({"now": F.lit(1), "then": F.lit(0)})
    if before is not None:
        both = both.unionByName(before.withColumns({"now": F.lit(0), "then": F.lit(1)}))
    times = both.groupBy(*after.columns).agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("bigint"))
    more, fewer = F.greatest(F.col("now") - F.col("then"), F.lit(0)), F.greatest(F.col("then") - F.col("now"), F.lit(0))
    return times.agg(total("now").alias("rows"), total(more).alias("added"), total(fewer).alias("removed")).select(F.lit(name).alias("name"), "*")
