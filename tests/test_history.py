"""Histories, monthly stock and lifetimes against plain loops over random establishments."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from firmstat.operators.history import VERSION, establishment_history, lifetime_survival, monthly_stock

AS_OF = dt.date(2021, 6, 10)
EST = "establishment_id string, status string, status_date date, start_date date, activity_code string, state string, municipality_code string"


def test_any_snapshot_can_be_rebuilt_from_the_history(spark):
    draw = random.Random(1)
    snapshots = [f"2026-0{m}-01" for m in range(1, 9)]
    rows = []
    for i in range(60):
        for s in snapshots:
            for _ in range(draw.choice([0, 1, 1, 1, 2])):
                rows.append((str(i % 20), draw.choice(["Ativa", "Baixada", None]), draw.choice([AS_OF, None]), None, "1", None, "7", s))
    est = spark.createDataFrame(rows, EST + ", snapshot string")
    found = establishment_history(est)
    assert found.columns == [*VERSION, "valid_from", "valid_to"]
    found = [tuple(r) for r in found.collect()]
    for s in snapshots:
        held = [r[:6] for r in found if r[6] <= s and (r[7] is None or r[7] > s)]
        assert len(held) == len(set(held))
        assert set(held) == {(*r[:3], *r[4:7]) for r in rows if r[7] == s}
    # Runs are as long as they can be.
    assert not {(r[:6], r[6]) for r in found} & {(r[:6], r[7]) for r in found}
    assert establishment_history(est.limit(0)).count() == 0


@pytest.fixture(scope="module")
def establishments(spark):
    draw = random.Random(2)
    day = lambda: draw.choice([None, dt.date(1980, 1, 1) + dt.timedelta(draw.randrange(16000)), dt.date(2021, 6, draw.randrange(1, 30))])
    rows = []
    for i in range(700):
        rows.append((str(i), draw.choice(["Ativa", "Baixada", "Baixada", None]), day(), day(), draw.choice("1239"), draw.choice(["SP", None]), "7"))
    rows += rows[:40]
    act = spark.createDataFrame([("1", "A"), ("2", "B"), ("2", "B"), ("3", None)], "activity_code string, sector string")
    joined = []
    for _, status, ended, started, code, state, _ in rows:
        if started is None or started > AS_OF or status == "Baixada" and (ended is None or ended < started):
            continue
        for sector in {"1": ["A"], "2": ["B", "B"], "3": [None], "9": [None]}[code]:
            joined.append((state, sector, started, ended if status == "Baixada" else None))
    return spark.createDataFrame(rows, EST), act, joined


def test_stock_equals_counting_month_by_month(establishments):
    est, act, joined = establishments
    found = {(r.month, r.state, r.sector): r.stock for r in monthly_stock(est, act, AS_OF, dt.date(2001, 5, 20)).collect()}
    pairs = {r[:2] for r in joined}
    months = [dt.date(y, m, 1) for y in range(2001, 2022) for m in range(1, 13) if (2001, 5) <= (y, m) <= (2021, 6)]
    assert found.keys() == {(m, *pair) for m in months for pair in pairs}
    for month in months:
        end = min((month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1), AS_OF)
        for pair in pairs:
            still = sum(r[:2] == pair and r[2] <= end and (r[3] is None or r[3] > end) for r in joined)
            assert found[(month, *pair)] == still
    assert monthly_stock(est.limit(0), act, AS_OF).count() == 0
    with pytest.raises(ValueError):
        monthly_stock(est, act, AS_OF, dt.date(2022, 1, 1))


def test_survival_equals_a_plain_loop(establishments):
    est, act, joined = establishments
    found = {(r.sector, r.age): r[2:] for r in lifetime_survival(est, act, AS_OF).collect()}
    lives = defaultdict(list)
    for _, sector, started, ended in joined:
        if started >= dt.date(1990, 1, 1) and (ended is None or ended <= AS_OF):
            last = ended or AS_OF
            lives[sector].append(((last.year * 12 + last.month - started.year * 12 - started.month) // 12, ended is not None))
    assert found.keys() == {(s, age) for s, ages in lives.items() for age in range(max(ages)[0] + 1)}
    for sector, ages in lives.items():
        survival = 1.0
        for age in range(max(ages)[0] + 1):
            at_risk, closures = sum(a >= age for a, _ in ages), sum(a == age and c for a, c in ages)
            survival *= 1 - closures / at_risk
            assert found[sector, age][:2] == (at_risk, closures)
            assert found[sector, age][2] == pytest.approx(survival) and 0 <= found[sector, age][2] <= 1
