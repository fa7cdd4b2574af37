"""Reports under random filters against a pandas computation of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from firmstat.operators import reports as rep

STATES = ["SP", "PR", None, ""]
SECTORS = ["Comércio", "Construção", None]
STATUSES = ["Ativa", "Baixada", "Inapta", None]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

stock_rows = st.lists(
    st.tuples(st.sampled_from(STATES), st.sampled_from(SECTORS), st.sampled_from(STATUSES), st.integers(1, 50)),
    min_size=0,
    max_size=25,
)
selection = st.tuples(
    st.lists(st.sampled_from(["SP", "PR", "RJ"]), max_size=2, unique=True),
    st.lists(st.sampled_from(["Comércio", "Construção"]), max_size=1, unique=True),
)


def selected(df: pd.DataFrame, states, sectors) -> pd.DataFrame:
    if states:
        df = df[df["state"].isin(states)]
    if sectors:
        df = df[df["sector"].isin(sectors)]
    return df


def pct(a, b):
    return 0.0 if not b else 100.0 * a / b


@SETTINGS
@given(stock_rows, selection)
def test_stock_reports(spark, rows, sel):
    states, sectors = sel
    df = spark.createDataFrame(rows, "state string, sector string, status string, establishments long")
    pdf = pd.DataFrame(rows, columns=["state", "sector", "status", "establishments"])
    f = selected(pdf, states, sectors)
    total, active = int(f["establishments"].sum()), int(f.loc[f["status"] == "Ativa", "establishments"].sum())
    got = rep.kpi_stock(df, states, sectors).first()
    assert (got["total"], got["active"]) == (total, active)
    assert got["active_pct"] == pytest.approx(pct(active, total))

    by_state = selected(pdf, [], sectors)
    by_state = by_state[(by_state["status"] == "Ativa") & by_state["state"].notna()]
    expected = by_state.groupby("state")["establishments"].sum().to_dict()
    assert {r["state"]: r["active"] for r in rep.active_by_state(df, sectors).collect()} == expected

    mix = f[f["state"].notna()].assign(bucket=lambda d: d["status"].where(d["status"].isin(["Ativa", "Baixada"]), "Outras"))
    sums = mix.groupby(["state", "bucket"])["establishments"].sum()
    totals = mix.groupby("state")["establishments"].sum()
    got_mix = {(r["state"], r["bucket"]): (r["establishments"], r["pct"]) for r in rep.status_mix(df, states, sectors).collect()}
    assert set(got_mix) == set(sums.index)
    for key, n in sums.items():
        assert got_mix[key][0] == n and got_mix[key][1] == pytest.approx(100.0 * n / totals[key[0]])


month_rows = st.lists(
    st.tuples(
        st.integers(0, 40).map(lambda m: dt.date(2004 + m // 12, 1 + m % 12, 1)),
        st.sampled_from(STATES),
        st.sampled_from(SECTORS),
        st.integers(1, 9),
    ),
    min_size=0,
    max_size=30,
)
years = st.tuples(st.integers(2003, 2006), st.integers(2005, 2008))


@SETTINGS
@given(month_rows, selection, years)
def test_monthly_reports(spark, rows, sel, yrs):
    states, sectors = sel
    df = spark.createDataFrame(rows, "month date, state string, sector string, openings long")
    pdf = pd.DataFrame(rows, columns=["month", "state", "sector", "openings"])
    f = selected(pdf, states, sectors)
    f = f[f["month"].map(lambda d: yrs[0] <= d.year <= yrs[1]).astype(bool)]
    monthly = f.groupby("month")["openings"].sum().sort_index()
    avg = monthly.rolling(12, min_periods=1).mean()
    got = [(r["month"], r["openings"], r["moving_avg"]) for r in rep.openings_trend(df, states, sectors, yrs).collect()]
    assert [(m, o) for m, o, _ in got] == list(monthly.items())
    assert [a for _, _, a in got] == pytest.approx(list(avg))
    for year in (2005, 2007):
        expected = int(f.loc[f["month"].map(lambda d: d.year == year).astype(bool), "openings"].sum())
        assert rep.kpi_openings(df, states, sectors, yrs, year).first()["openings"] == expected


cohort_rows = st.lists(
    st.tuples(st.integers(2012, 2027), st.sampled_from(STATES), st.sampled_from(SECTORS), st.integers(1, 9), st.integers(0, 9)),
    min_size=0,
    max_size=25,
).map(lambda rs: [(y, s, c, o, min(a, o)) for y, s, c, o, a in rs])


@SETTINGS
@given(cohort_rows, selection, st.tuples(st.integers(2010, 2016), st.integers(2014, 2030)))
def test_cohort_reports(spark, rows, sel, yrs):
    states, sectors = sel
    df = spark.createDataFrame(rows, "opening_year long, state string, sector string, opened long, active long")
    pdf = pd.DataFrame(rows, columns=["opening_year", "state", "sector", "opened", "active"])
    f = selected(pdf, states, sectors)
    curve = f[(f["opening_year"] >= yrs[0]) & (f["opening_year"] <= min(yrs[1], 2025))].groupby("opening_year")[["opened", "active"]].sum()
    curve = curve[curve["opened"] > 0]
    got = [(r["opening_year"], r["opened"], r["active"], r["active_pct"]) for r in rep.survival_curve(df, states, sectors, yrs).collect()]
    assert [(y, o, a) for y, o, a, _ in got] == [(y, r.opened, r.active) for y, r in curve.iterrows()]
    assert [p for *_, p in got] == pytest.approx([100.0 * r.active / r.opened for _, r in curve.iterrows()])
    qualifying = [y for y, r in curve.iterrows() if 100.0 * r.active / r.opened >= 50]
    half = rep.half_life_cohort(rep.survival_curve(df, states, sectors, yrs)).first()[0]
    assert half == (min(qualifying) if qualifying else None)
    c = f[f["opening_year"] == 2016]
    assert rep.kpi_survival(df, states, sectors).first()[0] == pytest.approx(pct(c["active"].sum(), c["opened"].sum()))
