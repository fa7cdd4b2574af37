"""Carrying aggregates forward gives the same rows as rebuilding them, snapshot after snapshot."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

from golden import SNAPSHOT, raw_tables
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.operators.aggregates import build_aggregates
from firmstat.plans.incremental import Aggregates, advance, movement
from firmstat.plans.pipeline import build_model

AS_OF = dt.date(2026, 7, 12)


def test_three_snapshots_in_a_row_equal_full_rebuilds(spark, sf0001):
    co, est, act, mun = raw_tables(spark)
    big = [spark.read.parquet(f"{sf0001}/{t}.parquet").where(F.col("snapshot") == SNAPSHOT) for t in ("company_rows", "establishment_rows")]
    half = lambda df, n: df.where(F.crc32(F.col("company_id").cast("binary")) % 10 < n)
    closed = F.when(F.crc32(F.col("company_id").cast("binary")) % 10 == 1, F.lit("08")).otherwise(F.col("status"))
    steps = [
        (co.unionByName(half(big[0], 4)), est.unionByName(half(big[1], 4))),
        (half(big[0], 5), half(big[1], 6).withColumn("status", closed)),
        (half(big[0], 5), half(big[1], 6).withColumn("status", closed)),
        (co, est.limit(0)),
    ]
    act = act.unionByName(spark.read.parquet(f"{sf0001}/activity_codes.parquet"))
    mun = mun.unionByName(spark.read.parquet(f"{sf0001}/municipality_codes.parquet"))
    state = Aggregates()
    for i, (companies, establishments) in enumerate(steps):
        m = build_model(companies, establishments, act, mun, SNAPSHOT)
        after = advance(state, m, AS_OF)
        rebuilt = build_aggregates(m.establishments, m.companies, m.dim_activity, m.dim_municipality, AS_OF)
        assert after.published.keys() == rebuilt.keys()
        for name, df in rebuilt.items():
            assert after.published[name].columns == df.columns
            assert Counter(after.published[name].collect()) == Counter(df.collect()), (i, name)
        moved = reduce(DataFrame.unionByName, [movement(n, df, state.published.get(n)) for n, df in after.published.items()])
        for name, rows, added, removed in moved.collect():
            before = state.published[name].count() if i else 0
            assert rows == before + added - removed
            assert i != 2 or added == removed == 0
        state = after
