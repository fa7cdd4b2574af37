"""Establishments over time: their history across snapshots, the stock month by month, and how long they live."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmstat.functions.codes import CLOSED
from firmstat.functions.columns import month_start
from firmstat.operators.filters import filter_date_window
from firmstat.operators.joins import join_dim_left

VERSION = ["establishment_id", "status", "status_date", "activity_code", "state", "municipality_code"]


def establishment_history(est: DataFrame) -> DataFrame:
    """Each version of an establishment with the time it held: from which snapshot until which.

    ``est`` has the typed establishments of any number of snapshots and their
    ``snapshot``.  A version is a combination of status, status date, activity
    and place; NULL equals NULL and repeated rows count once.  Every unbroken
    run of successive snapshots that hold a version gives one row;
    ``valid_to`` is the first snapshot without it, NULL if it still holds.  So
    the versions of any snapshot s are the rows with valid_from <= s and
    valid_to NULL or > s.

    One shuffle: each version gathers the numbers of its snapshots, of which
    there is one a month, and its runs are cut out of that short list.
    """
    names = sorted(r[0] for r in est.select("snapshot").distinct().collect())
    if not names:
        return est.select(*VERSION, F.col("snapshot").alias("valid_from"), F.col("snapshot").alias("valid_to"))
    labels = F.lit(names)
    held = est.groupBy(*VERSION).agg(F.collect_set(F.array_position(labels, F.col("snapshot")).cast("int")).alias("at"))
    at = F.array_sort("at")
    first = F.filter(at, lambda i: ~F.array_contains("at", i - 1))
    last = F.filter(at, lambda i: ~F.array_contains("at", i + 1))
    runs = held.select(*VERSION, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("run"))
    return runs.select(
        *VERSION, F.get(labels, F.col("run.first") - 1).alias("valid_from"), F.get(labels, F.col("run.last")).alias("valid_to")
    )


def _with_closing_date(est: DataFrame, act: DataFrame) -> DataFrame:
    """state, sector, start_date and ``closed``: the status date of closed rows, else NULL.

    Closed rows without a status date, or with one before their start, drop.
    """
    sectors = act.select("activity_code", "sector")
    rows = join_dim_left(est.select("start_date", "state", "status", "status_date", "activity_code"), sectors, "activity_code")
    is_closed = F.coalesce(F.col("status") == F.lit(CLOSED), F.lit(False))
    rows = rows.where(~is_closed | (F.col("status_date") >= F.col("start_date")))
    return rows.select("state", "sector", "start_date", F.when(is_closed, F.col("status_date")).alias("closed"))


def monthly_stock(est: DataFrame, act: DataFrame, as_of: dt.date, start: dt.date = dt.date(1996, 1, 1)) -> DataFrame:
    """Establishments open at the end of each month from ``start`` to ``as_of``, per state and sector.

    Every pair of state and sector has a row for every month, 0 where nothing
    was open; the last month ends on ``as_of``.  Openings before ``start`` count
    from the first month on.  The facts shrink to one sum per month and pair
    before the running total is formed.
    """
    if as_of < start:
        raise ValueError("as_of lies before start")
    rows = _with_closing_date(est.where(F.col("start_date") <= F.lit(as_of)), act)
    first = F.trunc(F.lit(start), "month")
    month_of = lambda day: F.greatest(month_start(day), first)
    opened = F.struct(month_of("start_date").alias("month"), F.lit(1).alias("change"))
    closed = F.when(F.col("closed") <= F.lit(as_of), F.struct(month_of("closed").alias("month"), F.lit(-1).alias("change")))
    changes = rows.select("state", "sector", F.explode(F.array(opened, closed)).alias("e")).where("e is not null").select("state", "sector", "e.*")
    changes = changes.groupBy("state", "sector", "month").agg(F.sum("change").alias("change"))
    calendar = F.explode(F.sequence(first, F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))).alias("month")
    pairs = rows.select("state", "sector").distinct().select("state", "sector", calendar, F.lit(0).cast("bigint").alias("change"))
    by_month = changes.unionByName(pairs).groupBy("state", "sector", "month").agg(F.sum("change").alias("change"))
    until = Window.partitionBy("state", "sector").orderBy("month")
    return by_month.select("month", "state", "sector", F.sum("change").over(until).alias("stock"))


def _months(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def lifetime_survival(est: DataFrame, act: DataFrame, as_of: dt.date, start: dt.date = dt.date(1990, 1, 1)) -> DataFrame:
    """Per sector and age in years, the share of establishments that live longer.

    Establishments still open at ``as_of`` count only as long as they were
    observed: ``at_risk`` are those that reached the age, open or not, and
    ``closures`` those that closed at it; ``survival`` is the product of the
    shares that got through each age so far (the Kaplan-Meier estimate).
    Closures after ``as_of`` drop.  No age up to the sector's highest is left out.
    """
    rows = _with_closing_date(filter_date_window(est, "start_date", start, as_of), act)
    rows = rows.where(F.col("closed").isNull() | (F.col("closed") <= F.lit(as_of)))
    age = F.floor((_months(F.coalesce("closed", F.lit(as_of))) - _months("start_date")) / 12).cast("int")
    ended = rows.groupBy("sector", age.alias("age")).agg(F.count(F.lit(1)).alias("n"), F.count("closed").alias("closures"))
    nothing = F.lit(0).cast("bigint")
    ages = ended.groupBy("sector").agg(F.max("age").alias("last"))
    ages = ages.select("sector", F.explode(F.sequence(F.lit(0), "last")).alias("age"), nothing.alias("n"), nothing.alias("closures"))
    filled = ended.unionByName(ages).groupBy("sector", "age").agg(F.sum("n").alias("n"), F.sum("closures").alias("closures"))
    by_age = Window.partitionBy("sector").orderBy("age")
    filled = filled.withColumn("at_risk", F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
    survival = F.product(1 - F.col("closures") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("sector", "age", "at_risk", "closures", survival.alias("survival"))
