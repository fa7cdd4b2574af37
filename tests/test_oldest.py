"""The earliest active head offices against a brute-force sort of the full join."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from firmstat.operators.aggregates import oldest_active_ranked

EST = "establishment_id string, company_id string, is_head_office boolean, status string, start_date date, state string, activity_code string"

establishments = st.lists(
    st.tuples(
        st.integers(0, 30),  # company
        st.integers(0, 5).map(lambda d: dt.date(2000 + d, 1, 1)),
        st.sampled_from(["SP", "PR", None]),
        st.integers(1, 3),  # copies of the row
    ),
    min_size=0,
    max_size=40,
)
companies = st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["A", "B", None]), st.integers(1, 2)), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(establishments, companies, st.integers(1, 12))
def test_matches_brute_force(spark, est_rows, co_rows, k):
    # Made-up register rows: few distinct dates, repeats, and companies missing or listed twice.
    est = [
        (f"{c:08d}0001{i % 7:02d}", f"{c:08d}", True, "Ativa", d, s, "4711302")
        for i, (c, d, s, copies) in enumerate(est_rows)
        for _ in range(copies)
    ]
    co = [(f"{c:08d}", name) for c, name, copies in co_rows for _ in range(copies)]
    est_df = spark.createDataFrame(est, EST)
    co_df = spark.createDataFrame(co, "company_id string, legal_name string")
    act_df = spark.createDataFrame([("4711302", "Comércio")], "activity_code string, sector string")
    got = [tuple(r) for r in oldest_active_ranked(est_df, co_df, act_df, k=k).orderBy("rank").select(
        "legal_name", "start_date", "state", "sector", "establishment_id").collect()]

    e = pd.DataFrame(est, columns=["establishment_id", "company_id", "h", "s", "start_date", "state", "activity_code"])
    c = pd.DataFrame(co, columns=["company_id", "legal_name"])
    j = e.merge(c, on="company_id").assign(sector="Comércio")
    def key(col):
        return col.map(lambda v: (v is None or v != v, "" if v is None or v != v else v))

    j = j.sort_values(["start_date", "establishment_id", "legal_name", "state", "sector"], key=key, kind="mergesort")
    expected = [
        (None if r.legal_name != r.legal_name else r.legal_name, r.start_date, None if r.state != r.state else r.state, r.sector, r.establishment_id)
        for r in j.head(k).itertuples()
    ]
    assert got == expected
