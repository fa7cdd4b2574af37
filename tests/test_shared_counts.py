"""Aggregates from one pass over the establishments equal those that each read them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from golden import SNAPSHOT, raw_tables
from pyspark.sql import functions as F

from firmstat.operators.aggregates import build_aggregates
from firmstat.operators.shared_counts import counted_aggregates, shared_counts
from firmstat.plans.pipeline import build_model
from firmstat.session import stored

AS_OF = dt.date(2026, 7, 12)


def raw(spark, folder):
    names = ("company_rows", "establishment_rows", "activity_codes", "municipality_codes")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in names]


@pytest.mark.parametrize("source", ["by hand", "sf0.01", "odd", "empty"])
def test_one_pass_equals_single_aggregates(spark, data_root, source):
    if source == "odd" and not (data_root / "odd").exists():
        pytest.skip("no table set with odd rows")
    tables = raw(spark, data_root / source) if source in ("sf0.01", "odd") else list(raw_tables(spark))
    if source == "empty":
        tables = [t.limit(0) for t in tables]
    elif source == "by hand":
        # Lists that repeat a code count its establishments more than once.
        tables[2:] = [t.unionByName(t.where(F.col("code").isin("4711302", "7107"))) for t in tables[2:]]
    m = build_model(*tables, SNAPSHOT)
    counts = stored(shared_counts(m.establishments, m.dim_activity, AS_OF), "counts")
    found = counted_aggregates(counts, m.dim_activity, m.dim_municipality)
    expected = build_aggregates(m.establishments, m.companies, m.dim_activity, m.dim_municipality, AS_OF)
    assert expected.keys() - found.keys() == {"oldest_active", "median_capital"}
    for name, df in found.items():
        assert df.dtypes == expected[name].dtypes, name
        assert Counter(df.collect()) == Counter(expected[name].collect()), name


def test_one_pass_reads_the_establishments_once(spark, sf0001):
    m = build_model(*raw(spark, sf0001), SNAPSHOT)
    plan = shared_counts(m.establishments, m.dim_activity, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2  # establishments and the activity list
