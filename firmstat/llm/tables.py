"""Helpers the operators share: row keys, free column names, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmstat.session import stored


def keyed(df: DataFrame, id_column: str, key: str) -> DataFrame:
    """``df`` with a column ``key`` that tells every row from every other.

    Ids that are filled and unique serve as they are.  Otherwise the rows are
    numbered and stored, so that the numbers hold for every later use.
    """
    column = F.col(f"`{id_column}`")
    repeated = df.groupBy(column.alias("id")).count().where("count > 1 or id is null")
    if repeated.isEmpty():
        return df.withColumn(key, column)
    return stored(df.withColumn(key, F.monotonically_increasing_id()), "keyed")


def new_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def running_total(df: DataFrame, order: list[Column], value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows, over the whole table in ``order``.

    Rows are dealt out by ranges of the order; each range is summed on its own
    and then shifted by the total of the ranges before it, of which there are
    as many as partitions.  Rows that tie in ``order`` may take either place.
    """
    part, shift = new_name(df, "part"), new_name(df, "shift")
    dealt = stored(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(part).agg(F.sum(value).alias(shift))
    shifts = shifts.select(part, F.coalesce(F.sum(shift).over(before), F.lit(0)).alias(shift))
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col(shift)
    return dealt.join(F.broadcast(shifts), part).withColumn(into, total).drop(part, shift)
