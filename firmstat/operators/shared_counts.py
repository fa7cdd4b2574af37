"""The counting aggregates of the register from one pass over its establishments.

Nine of the eleven aggregates count establishments, each by keys of its own.
Here one scan of the facts counts them by six sets of keys at once; each
aggregate then follows from one or two of these far smaller tables.  The
results equal those of the single functions in
:mod:`firmstat.operators.aggregates`, which read the facts once each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.functions.codes import ACTIVE, CLOSED
from firmstat.functions.columns import calendar_year, email_domain, month_start, normalize_name
from firmstat.operators import aggregates as agg
from firmstat.operators.filters import is_real_name
from firmstat.operators.joins import bounded_broadcasts, join_dim_inner, join_dim_left

# The keys that establishments are counted by, under the name of each set.
KEY_SETS = {
    "opened": ["opened_month", "state", "sector"],
    "closed": ["closed_month", "state", "sector"],
    "stock": ["opening_year", "state", "sector", "status", "municipality_code"],
    "activity": ["state", "activity_code"],
    "trade_name": ["trade_name"],
    "domain": ["domain"],
}
KEYS = list(dict.fromkeys(key for keys in KEY_SETS.values() for key in keys))


def _grouping_number(keys: list[str]) -> int:
    """The ``grouping_id`` of a set: one bit per key, the first the highest, set where the key is left out."""
    return reduce(lambda bits, key: 2 * bits + (key not in keys), KEYS, 0)


def shared_counts(est: DataFrame, act: DataFrame, as_of: agg.DateLike | None = None) -> DataFrame:
    """Establishments counted by every set of :data:`KEY_SETS`, named in ``key_set``; the other keys are NULL.

    ``rows`` and ``active_rows`` count facts.  ``listed`` and ``active_listed``
    count each as often as the activity list holds its code (once if it doesn't),
    as a join with the list would.  Rows whose own key is NULL because they don't
    belong in a set (not opened in time, no real name and so on) are left out.
    ``act`` gives each code one sector, however often it lists the code.
    """
    until = agg._as_of(as_of)
    (copies,) = bounded_broadcasts(act.groupBy("activity_code", "sector").agg(F.count(F.lit(1)).alias("copies")))
    active, closed = (F.col("status") == F.lit(status) for status in (ACTIVE, CLOSED))
    opened = F.col("start_date").between(agg._date(agg.OPENINGS_FROM), until)
    ended = closed & F.col("status_date").between(agg._date(agg.FLOWS_FROM), until)
    keyed = join_dim_left(est, copies, "activity_code").select(
        F.when(opened, month_start("start_date")).alias("opened_month"),
        F.when(ended, month_start("status_date")).alias("closed_month"),
        calendar_year("start_date").alias("opening_year"),
        "state",
        "sector",
        "status",
        "municipality_code",
        "activity_code",
        F.when(active & is_real_name("trade_name"), normalize_name("trade_name")).alias("trade_name"),
        F.when(active & F.col("email").contains("@"), email_domain("email")).alias("domain"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce(active, F.lit(False)).cast("int").alias("is_active"),
    )
    counted = keyed.groupingSets([[F.col(k) for k in keys] for keys in KEY_SETS.values()], *KEYS).agg(
        F.grouping_id().alias("grouping"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_active").alias("active_rows"),
        F.sum("copies").alias("listed"),
        F.sum(F.col("copies") * F.col("is_active")).alias("active_listed"),
    )
    names = F.create_map(*[F.lit(x) for name, keys in KEY_SETS.items() for x in (_grouping_number(keys), name)])
    named = counted.withColumn("key_set", names[F.col("grouping").cast("int")]).drop("grouping")
    own_key = {"opened": "opened_month", "closed": "closed_month", "activity": "activity_code", "trade_name": "trade_name", "domain": "domain"}
    return named.where(reduce(lambda a, b: a & b, [(F.col("key_set") != s) | F.col(k).isNotNull() for s, k in own_key.items()]))


def counted_aggregates(counts: DataFrame, act: DataFrame, mun: DataFrame) -> dict[str, DataFrame]:
    """The nine counting aggregates from the (stored) result of :func:`shared_counts`."""

    def part(name: str) -> DataFrame:
        return counts.where(F.col("key_set") == F.lit(name))

    def total(df: DataFrame, keys: list, **sums: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(column).alias(name) for name, column in sums.items()])

    opened, stock = part("opened").withColumnRenamed("opened_month", "month"), part("stock")
    none = F.lit(0).cast("bigint")
    place = ["month", "state", "sector"]
    openings = opened.where(F.col("month") >= agg._date(agg.FLOWS_FROM)).select(*place, F.col("listed").alias("o"), none.alias("c"))
    closures = part("closed").select(F.col("closed_month").alias("month"), "state", "sector", none.alias("o"), F.col("listed").alias("c"))
    # Openings and closures with a NULL key stand in rows of their own.
    side = F.when(F.col("state").isNull() | F.col("sector").isNull(), F.col("o") > 0).alias("side")
    in_activities = join_dim_inner(
        part("activity").where("active_rows > 0").select("state", "activity_code", "active_rows"),
        act.select("activity_code", "sector", "activity_name"),
        "activity_code",
    )
    in_municipalities = join_dim_inner(stock, mun.select("municipality_code", "municipality_name"), "municipality_code")
    cube_keys = ["opening_year", "state", "municipality_name", "sector", "status"]
    return {
        "monthly_openings": opened.select(*place, F.col("listed").alias("openings")),
        "status_counts": total(stock, ["state", "sector", "status"], establishments="listed"),
        "active_by_activity": total(in_activities, ["state", "sector", "activity_name"], active="active_rows"),
        "monthly_flows": total(openings.unionByName(closures), [*place, side], openings="o", closures="c").drop("side"),
        "cohort_survival": total(
            opened, [calendar_year("month").alias("opening_year"), "state", "sector"], opened="listed", active="active_listed"
        ),
        "active_by_municipality": total(
            in_municipalities.where("active_rows > 0"), ["municipality_name", "state"], active="active_rows"
        ),
        "trade_name_ranking": agg.top_trade_names(part("trade_name").select("trade_name", F.col("rows").alias("active"))),
        "email_domain_ranking": agg.top_email_domains(part("domain").select("domain", F.col("rows").alias("accounts"))),
        "registry_cube": total(in_municipalities, cube_keys, establishments="listed"),
    }
