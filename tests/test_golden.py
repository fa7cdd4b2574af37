"""Aggregates, checks and reports on the hand-built register, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from firmstat.operators import aggregates as agg
from firmstat.operators import quality as qc
from firmstat.operators import reports as rep
from firmstat.plans.pipeline import build_model

from golden import SNAPSHOT, raw_tables

AS_OF = dt.date(2026, 7, 12)
D = dt.date


@pytest.fixture(scope="module")
def model(spark):
    return build_model(*raw_tables(spark), SNAPSHOT)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def same(df, expected):
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert rows(df) == sorted(expected, key=key)


def test_typed_establishments(model):
    est = {r["establishment_id"]: r for r in model.establishments.collect()}
    first = est["00000001000100"]
    assert first["trade_name"] == "Padaria Sol" and first["is_head_office"] is True
    assert first["status"] == "Ativa" and first["start_date"] == D(2016, 1, 10)
    assert est["00000004000100"]["start_date"] is None and est["00000004000100"]["status_date"] is None
    assert est["00000006000100"]["status_date"] is None and est["00000006000100"]["state"] is None
    assert est["00000007000100"]["status"] == "99" and est["00000007000100"]["start_date"] == D(2099, 1, 1)


def test_typed_companies(model):
    capital = {r["legal_name"]: r["capital"] for r in model.companies.collect()}
    assert capital == {"ALFA": 1000.0, "BETA": 2001.0, "GAMA": 0.0, "DELTA": None, "EPS": 500.0}


def test_monthly_openings(model):
    same(
        agg.monthly_openings(model.establishments, model.dim_activity, AS_OF),
        [
            (D(1995, 7, 1), None, "Construção", 1),
            (D(2016, 1, 1), "SP", "Comércio", 2),
            (D(2016, 3, 1), "SP", "Comércio", 1),
            (D(2020, 5, 1), "SP", None, 1),
            (D(2025, 6, 1), "PR", "Construção", 1),
        ],
    )


def test_status_counts(model):
    out = rows(agg.status_counts(model.establishments, model.dim_activity))
    assert len(out) == 8 and sum(r[3] for r in out) == 9
    assert ("SP", "Comércio", "Ativa", 2) in out


def test_active_by_activity(model):
    same(
        agg.active_by_activity(model.establishments, model.dim_activity),
        [
            ("SP", "Comércio", "Supermercados", 2),
            ("PR", "Comércio", "Supermercados", 1),
            ("PR", "Construção", "Obras", 1),
            ("PR", "Não classificado", "Lacuna", 1),
        ],
    )


def test_monthly_flows_keeps_null_keys_apart(model):
    same(
        agg.monthly_flows(model.establishments, model.dim_activity, AS_OF),
        [
            (D(2016, 1, 1), "SP", "Comércio", 2, 0),
            (D(2016, 3, 1), "SP", "Comércio", 1, 0),
            (D(2016, 4, 1), "SP", "Comércio", 0, 1),
            (D(2020, 5, 1), "SP", None, 1, 0),
            (D(2020, 5, 1), "SP", None, 0, 1),
            (D(2025, 6, 1), "PR", "Construção", 1, 0),
        ],
    )


def test_cohort_survival(model):
    same(
        agg.cohort_survival(model.establishments, model.dim_activity, AS_OF),
        [(1995, None, "Construção", 1, 0), (2016, "SP", "Comércio", 3, 2), (2020, "SP", None, 1, 0), (2025, "PR", "Construção", 1, 1)],
    )


def test_active_by_municipality(model):
    same(agg.active_by_municipality(model.establishments, model.dim_municipality), [("CURITIBA", "PR", 3), ("SAO PAULO", "SP", 2)])


def test_trade_names(model):
    same(agg.trade_name_ranking(model.establishments), [("PADARIA SOL", 2)])


def test_email_domains(model):
    same(agg.email_domain_ranking(model.establishments, min_count=0), [("gmail.com", 2), ("", 1), ("x.com", 1)])
    assert agg.email_domain_ranking(model.establishments).count() == 0


def test_oldest_active_in_order(model):
    got = [tuple(r) for r in agg.oldest_active(model.establishments, model.companies, model.dim_activity).collect()]
    assert got == [
        ("BETA", D(1891, 1, 1), "PR", "Comércio"),
        ("ALFA", D(2016, 1, 10), "SP", "Comércio"),
        ("GAMA", D(2025, 6, 1), "PR", "Construção"),
    ]


def test_median_capital(model):
    same(agg.median_capital(model.establishments, model.companies, model.dim_activity), [("Comércio", 2, 1501.0)])


def test_registry_cube(model):
    out = rows(agg.registry_cube(model.establishments, model.dim_activity, model.dim_municipality))
    assert len(out) == 7 and sum(r[5] for r in out) == 8
    assert {r[0] for r in out} == {None, 1891, 2016, 2020, 2025, 2099}


def test_quality_checks(model):
    assert qc.check_null_dates(model.establishments).first()[0] == 11.11
    assert qc.check_orphan_codes(model.establishments, model.dim_activity).first()[0] == 1
    counts = dict(rows(qc.check_row_counts(model.companies, model.establishments, model.dim_activity, model.dim_municipality)))
    assert counts == {"companies": 5, "establishments": 9, "dim_activity": 3, "dim_municipality": 3}
    dist = [tuple(r) for r in qc.check_status_distribution(model.establishments).collect()]
    assert dist[0] == ("Ativa", 5) and sum(n for _, n in dist) == 9


def test_headline_reports(model):
    a1 = agg.monthly_openings(model.establishments, model.dim_activity, AS_OF)
    a2 = agg.status_counts(model.establishments, model.dim_activity)
    a5 = agg.cohort_survival(model.establishments, model.dim_activity, AS_OF)
    total, active, pct = rep.kpi_stock(a2).first()
    assert (total, active) == (9, 5) and pct == pytest.approx(55.5555555)
    assert rep.kpi_openings(a1).first()["openings"] == 1
    assert rep.kpi_openings(a1, year=2000).first()["openings"] == 0
    assert rep.kpi_survival(a5).first()[0] == pytest.approx(66.6666666)
    panel = rep.kpi_panel(a2, a1, a5).first()
    assert (panel["total"], panel["active"], panel["openings"]) == (9, 5, 1)
    assert panel["survival_pct"] == pytest.approx(66.6666666)
    assert rep.kpi_stock(a2, states=["XX"]).first() == (0, 0, 0.0)


def test_openings_trend_restarts_at_range(model):
    a1 = agg.monthly_openings(model.establishments, model.dim_activity, AS_OF)
    got = [(r["openings"], r["moving_avg"]) for r in rep.openings_trend(a1, years=(1990, 2026)).collect()]
    assert [o for o, _ in got] == [1, 2, 1, 1, 1]
    assert [m for _, m in got] == pytest.approx([1.0, 1.5, 4 / 3, 1.25, 1.2])


def test_state_reports(model):
    a2 = agg.status_counts(model.establishments, model.dim_activity)
    by_state = rep.active_by_state(a2)
    same(by_state, [("PR", 3), ("SP", 2)])
    state, active, share = rep.leading_state(by_state).first()
    assert (state, active) == ("PR", 3) and share == pytest.approx(60.0)
    assert rep.leading_state(rep.active_by_state(a2, sectors=["Nenhum"])).count() == 0
    mix = rows(rep.status_mix(a2))
    for st in ("PR", "SP", "EX"):
        assert sum(r[3] for r in mix if r[0] == st) == pytest.approx(100.0)
    ordered = [tuple(r) for r in rep.status_mix(a2, ordered=True).collect()]
    assert [r[0] for r in ordered] == ["SP"] * 3 + ["PR"] * 3
    assert ordered[4][1] == "Baixada" and ordered[4][2] is None
    wide = {r["state"]: r for r in rep.status_mix_pivot(rep.status_mix(a2)).collect()}
    assert wide["SP"]["Ativa"] == 50.0 and wide["PR"]["Outras"] is None


def test_survival_and_domain_share(model):
    a5 = agg.cohort_survival(model.establishments, model.dim_activity, AS_OF)
    assert rep.half_life_cohort(rep.survival_curve(a5)).first()[0] == 2016
    assert rep.half_life_cohort(rep.survival_curve(a5, states=["XX"])).first()[0] is None
    a8 = agg.email_domain_ranking(model.establishments, min_count=0)
    assert rep.domain_share(a8).first()[0] == pytest.approx(50.0)
    assert rep.domain_share(a8, "none.org").first()[0] == 0.0


def test_highlights_and_cube_slice(model):
    ranked = agg.oldest_active_ranked(model.establishments, model.companies, model.dim_activity)
    names = agg.trade_name_ranking(model.establishments)
    got = [tuple(r) for r in rep.highlights(ranked, names).collect()]
    assert got[0] == ("oldest", 1, "BETA", 1891, "PR")
    assert ("trade_name", 1, "Padaria Sol", 2, None) in got
    cube = agg.registry_cube(model.establishments, model.dim_activity, model.dim_municipality)
    total = rep.cube_slice(cube).first()
    assert (total["establishments"], total["active"]) == (8, 5)
    city = rep.cube_slice(cube, {"municipality_name": "CURITIBA", "opening_year": 2025}, ["sector"]).collect()
    assert [(r["sector"], r["establishments"], r["active"], r["state"]) for r in city] == [("Construção", 1, 1, None)]
    nothing = rep.cube_slice(cube, {"state": "XX"}).first()
    assert (nothing["establishments"], nothing["active"]) == (0, 0)


def test_status_transitions_between_snapshots(spark):
    from firmstat.operators.model import clean_establishments
    from firmstat.sources.layouts import LAYOUTS, staging_schema

    def row(company, status, snapshot):
        values = dict.fromkeys(LAYOUTS["establishments"])
        values.update(company_id=f"{company:08d}", branch_number="0001", check_digits="00", status=status)
        return tuple(values[k] for k in LAYOUTS["establishments"]) + (snapshot,)

    # Made-up establishments: 1 closes, 2 stays active (loaded twice), 3 is new, 4 disappears, 5 has no status twice.
    rows = [
        row(1, "02", "2026-06-14"), row(1, "08", "2026-07-12"),
        row(2, "02", "2026-06-14"), row(2, "02", "2026-07-12"), row(2, "02", "2026-07-12"),
        row(3, "02", "2026-07-12"),
        row(4, "04", "2026-06-14"),
        row(5, None, "2026-06-14"), row(5, None, "2026-07-12"),
    ]
    raw = spark.createDataFrame(rows, staging_schema("establishments", with_snapshot=True))
    out = agg.status_transitions(clean_establishments(raw, "2026-07-12"), clean_establishments(raw, "2026-06-14"))
    same(
        out,
        [
            ("changed", "Ativa", "Baixada", 1),
            ("same", "Ativa", "Ativa", 1),
            ("opened", None, "Ativa", 1),
            ("gone", "Inapta", None, 1),
            ("same", None, None, 1),
        ],
    )


def test_reports_honour_only_their_filters(model):
    a1 = agg.monthly_openings(model.establishments, model.dim_activity, AS_OF)
    a2 = agg.status_counts(model.establishments, model.dim_activity)
    a3 = agg.active_by_activity(model.establishments, model.dim_activity)
    a5 = agg.cohort_survival(model.establishments, model.dim_activity, AS_OF)
    a6 = agg.active_by_municipality(model.establishments, model.dim_municipality)
    a10 = agg.median_capital(model.establishments, model.companies, model.dim_activity)
    # The map ignores the state filter entirely.
    assert rows(rep.active_by_state(a2, sectors=["Comércio"])) == [("PR", 1), ("SP", 2)]
    # Capital ranking looks at sectors only.
    assert rows(rep.top_capital_sectors(a10, sectors=["Construção"])) == []
    # Survival ignores the years range; the trend honours it, on the calendar year of the month.
    assert rep.kpi_survival(a5, states=["SP"]).first()[0] == pytest.approx(66.6666666)
    assert [r["openings"] for r in rep.openings_trend(a1, years=(2016, 2016)).collect()] == [2, 1]
    assert rep.openings_trend(a1, states=["SP"], sectors=["Comércio"], years=(1990, 2026)).count() == 2
    # Municipalities honour states only.
    assert rows(rep.top_municipalities(a6, states=["SP"]).select("municipality_name", "label")) == [("SAO PAULO", "Sao Paulo (SP)")]
    # Selecting sectors switches the breakdown to activities.
    assert rows(rep.sector_breakdown(a3)) == [("Comércio", 3), ("Construção", 1), ("Não classificado", 1)]
    assert rows(rep.sector_breakdown(a3, sectors=["Comércio"])) == [("Supermercados", 3)]
    # Openings of a year outside the range count zero.
    assert rep.kpi_openings(a1, years=(2006, 2020), year=2025).first()["openings"] == 0
    assert rep.kpi_openings(a1, years=(1990, 2026), year=2016).first()["openings"] == 3
    # NULL keys drop out of grouped reports but stay in totals.
    assert rep.kpi_stock(a2).first()["total"] == 9
    assert sum(r["establishments"] for r in rep.status_mix(a2).collect()) == 8


def test_net_balance_counts_openings_and_closures(model):
    flows = agg.monthly_flows(model.establishments, model.dim_activity, AS_OF)
    expected = [(D(2016, 1, 1), 2, 0, 2), (D(2016, 3, 1), 1, 0, 1), (D(2016, 4, 1), 0, 1, -1), (D(2020, 5, 1), 1, 1, 0), (D(2025, 6, 1), 1, 0, 1)]
    same(rep.net_balance(flows, years=(1990, 2026)), expected)
    same(rep.net_balance(flows, ["SP"], ["Comércio"], (2016, 2019)), expected[:3])


def test_top_activities_and_capital(model):
    active = agg.active_by_activity(model.establishments, model.dim_activity)
    top = [tuple(r) for r in rep.top_activities(active).collect()]
    assert top == [("Supermercados", 3, "Supermercados"), ("Lacuna", 1, "Lacuna"), ("Obras", 1, "Obras")]
    assert [r[0] for r in rep.top_activities(active, ["PR"], k=2).collect()] == ["Lacuna", "Obras"]
    capital = model.establishments.sparkSession.createDataFrame(
        [("A", 3, 10.0), ("B", 1, 99.0), (None, 2, 10.0), ("C", 4, None)], "sector string, companies long, median_capital double"
    )
    assert [r[0] for r in rep.top_capital_sectors(capital).collect()] == ["B", "A", None, "C"]
    assert [r[0] for r in rep.top_capital_sectors(capital, ["A", "C"], k=1).collect()] == ["A"]


def test_filter_choices_are_what_is_there(model):
    found = rep.filter_choices(agg.status_counts(model.establishments, model.dim_activity))
    assert [tuple(r) for r in found.where("kind = 'state'").collect()] == [("state", "EX"), ("state", "PR"), ("state", "SP")]
    sectors = [r[1] for r in found.where("kind = 'sector'").collect()]
    assert sectors == sorted(sectors) and {"Comércio", "Construção"} < set(sectors) and len(sectors) == 3


def test_quality_report_holds_all_checks(model):
    counts = {"companies": 5, "establishments": 9, "dim_activity": 3, "dim_municipality": 3}
    statuses = {"Ativa": 5, "Baixada": 2, "Inapta": 1, "99": 1}
    expected = [("row_count", name, n) for name, n in counts.items()] + [("status", name, n) for name, n in statuses.items()]
    expected += [("null_start_date_pct", None, 11.11), ("orphan_activity_codes", None, 1)]
    same(qc.quality_report(model.companies, model.establishments, model.dim_activity, model.dim_municipality), [(a, b, float(c)) for a, b, c in expected])
