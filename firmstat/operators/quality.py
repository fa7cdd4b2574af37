"""Data-quality checks run after a rebuild.

They report values and never fail on them: the numbers are for people to read
and to store beside the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.operators.joins import join_anti


def _row_count(df: DataFrame, name: str) -> DataFrame:
    # A global aggregate always yields one row, 0 for an empty table.
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def check_row_counts(co: DataFrame, est: DataFrame, act: DataFrame, mun: DataFrame) -> DataFrame:
    """Row count of each of the four typed tables, repeated rows included."""
    return (
        _row_count(co, "companies")
        .unionByName(_row_count(est, "establishments"))
        .unionByName(_row_count(act, "dim_activity"))
        .unionByName(_row_count(mun, "dim_municipality"))
    )


def check_null_dates(est: DataFrame) -> DataFrame:
    """Percentage of establishments without a usable start date, 2 decimals, halves away from zero.

    The ratio is formed in decimal arithmetic so that rounding sees the exact
    quotient rather than a binary approximation of it.
    """
    missing = F.count_if(F.col("start_date").isNull()).cast("decimal(20,0)")
    total = F.count(F.lit(1)).cast("decimal(20,0)")
    pct = F.try_divide(missing * F.lit(100), total)
    return est.agg(F.round(pct, 2).cast("double").alias("null_pct"))


def check_orphan_codes(est: DataFrame, act: DataFrame) -> DataFrame:
    """Distinct non-NULL activity codes of establishments missing from the activity dimension."""
    codes = est.select("activity_code").where(F.col("activity_code").isNotNull())
    orphans = join_anti(codes, act.select("activity_code"), "activity_code")
    return orphans.agg(F.count_distinct("activity_code").alias("orphan_codes"))


def check_status_distribution(est: DataFrame) -> DataFrame:
    """Establishments per status, NULL and undecoded codes included, largest first."""
    counted = est.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return counted.orderBy(F.col("n").desc(), F.col("status").asc_nulls_last())


def quality_report(co: DataFrame, est: DataFrame, act: DataFrame, mun: DataFrame) -> DataFrame:
    """All four checks as one long table of (check_name, item, value)."""
    rows = check_row_counts(co, est, act, mun).select(
        F.lit("row_count").alias("check_name"),
        F.col("table_name").alias("item"),
        F.col("row_count").cast("double").alias("value"),
    )
    nulls = check_null_dates(est).select(
        F.lit("null_start_date_pct").alias("check_name"), F.lit(None).cast("string").alias("item"), F.col("null_pct").alias("value")
    )
    orphans = check_orphan_codes(est, act).select(
        F.lit("orphan_activity_codes").alias("check_name"),
        F.lit(None).cast("string").alias("item"),
        F.col("orphan_codes").cast("double").alias("value"),
    )
    statuses = est.groupBy("status").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("status").alias("check_name"), F.col("status").alias("item"), F.col("n").cast("double").alias("value")
    )
    return rows.unionByName(nulls).unionByName(orphans).unionByName(statuses)
