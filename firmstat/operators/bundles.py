"""Activities that businesses combine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.session import stored

ESTABLISHMENT = ["company_id", "branch_number", "check_digits"]


def activity_bundles(rows: DataFrame, one_in: int = 200) -> DataFrame:
    """Every set of two or more activities that at least one in ``one_in`` establishments registers together.

    ``rows`` are register rows of one snapshot.  An establishment's activities
    are the distinct codes of its main and secondary activities over all its
    rows.  Sets grow by one activity a round, and only from sets that are
    frequent themselves, so most rare combinations are never formed.  A round
    only adds up counts, so a task's memory depends on how many sets there are
    to count, not on the number of establishments.  Returns activities, in
    ascending order, and establishments.
    """
    codes = F.concat(F.array("activity_code"), F.coalesce(F.split("secondary_activities", ","), F.array().cast("array<string>")))
    codes = F.filter(F.transform(codes, lambda c: F.trim(c)), lambda c: c != "")
    main = rows.groupBy(*ESTABLISHMENT).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(codes)))).alias("items"))
    # Equal combinations are counted once, with their number.
    baskets = stored(main.groupBy("items").agg(F.count(F.lit(1)).alias("n")), "activities")
    total = baskets.agg(F.sum("n")).first()[0] or 0
    least = -(-total // one_in)
    frequent = lambda sets: stored(sets.groupBy("activities").agg(F.sum("n").alias("establishments")).where(F.col("establishments") >= least), "bundles")
    single = frequent(baskets.select(F.explode("items").alias("code"), "n").select(F.array("code").alias("activities"), "n"))
    # At most one_in times as many as an establishment has on average.
    common = [row.code for row in single.select(F.col("activities")[0].alias("code")).collect()]
    rest = F.filter("items", lambda c: c.isin(common)).alias("rest")
    # Each row holds a frequent set of n establishments and their later activities, by which it may grow.
    held = baskets.select(rest, "n").groupBy("rest").agg(F.sum("n").alias("n")).where(F.size("rest") > 1)
    held = stored(held, "common-activities").select(F.array().cast("array<string>").alias("activities"), "rest", "n")
    levels = [single]
    while not levels[-1].isEmpty():
        if len(levels) > 1:
            held = held.where(F.size("rest") > 0).join(levels[-1].select("activities"), "activities", "left_semi")
        else:
            held = _grown(held)
        held = _grown(held)
        levels.append(frequent(held.select("activities", "n")))
    return reduce(DataFrame.unionAll, levels).where(F.size("activities") > 1)


def _grown(held: DataFrame) -> DataFrame:
    """Every set with each one of its later activities added."""
    each = held.select("activities", "rest", "n", F.posexplode("rest").alias("at", "code"))
    later = F.slice("rest", F.col("at") + 2, F.size("rest"))
    return each.select(F.concat("activities", F.array("code")).alias("activities"), later.alias("rest"), "n")
