"""Laws that tie the aggregates together, on the scaled test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmstat.operators import aggregates as agg
from firmstat.operators import reports as rep
from firmstat.plans import jobs


@pytest.fixture(scope="module")
def model(spark, sf001):
    return jobs.load_model(spark, sf001)


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_stock_and_flow_totals(model):
    est, act, mun = model.establishments, model.dim_activity, model.dim_municipality
    as_of = "2026-07-12"
    a1 = agg.monthly_openings(est, act, as_of)
    a5 = agg.cohort_survival(est, act, as_of)
    assert total(a1, "openings") == total(a5, "opened")
    assert a5.where("active > opened or active < 0 or opened < 1").count() == 0
    dup = act.groupBy("activity_code").count().where("count > 1").select("activity_code")
    extra = est.join(dup, "activity_code").count()
    assert total(agg.status_counts(est, act), "establishments") == est.count() + extra
    flows = agg.monthly_flows(est, act, as_of).groupBy("month").agg(F.sum("openings").alias("o"))
    opens = agg.monthly_openings(est, act, as_of, start="1996-01-01").groupBy("month").agg(F.sum("openings").alias("o"))
    assert sorted(map(tuple, flows.where("o > 0").collect())) == sorted(map(tuple, opens.collect()))


def test_cube_rolls_up_to_municipalities(model):
    est, act, mun = model.establishments, model.dim_activity, model.dim_municipality
    cube = agg.registry_cube(est, act.dropDuplicates(["activity_code"]), mun)
    rolled = cube.where("status = 'Ativa'").groupBy("municipality_name", "state").agg(F.sum("establishments").alias("a"))
    direct = agg.active_by_municipality(est, mun)
    assert sorted(map(tuple, rolled.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_status_mix_shares(model):
    mix = rep.status_mix(agg.status_counts(model.establishments, model.dim_activity))
    sums = mix.groupBy("state").agg(F.sum("pct").alias("p")).collect()
    assert all(abs(r.p - 100.0) < 1e-9 for r in sums)


def test_first_snapshot_opens_every_establishment(spark, sf001):
    found = jobs.status_transitions(spark, sf001, current="2026-06-14").collect()
    assert found and {r.change if "change" in r else r[0] for r in found} == {"opened"}
