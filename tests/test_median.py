"""The exact median against a brute-force median, on random groups with repeats and NULL keys."""

from __future__ import annotations

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from firmstat.operators.aggregates import exact_median

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 400).map(lambda c: c / 4)), min_size=1, max_size=60
)


@settings(max_examples=15, deadline=None)
@given(values)
def test_exact_median_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r["count"], r.median) for r in exact_median(df, ["k"], "v").collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        vs = [v for k, v in rows if k == key]
        expected[key] = (len(vs), statistics.median(vs))
    assert got == expected


def test_median_of_wide_spread_values(spark):
    vals = [0.01, 3.0, 1e9, 1e9, 7.5, 1e-3, 12345.67, 2.0]
    df = spark.createDataFrame([("x", v) for v in vals], "k string, v double")
    assert exact_median(df, ["k"], "v").first().median == statistics.median(vals)


def test_median_of_densely_packed_values(spark):
    # Many distinct values inside one coarse bucket, spread over fine-bucket edges, with repeats.
    vals = [1000.0 + i * 0.01 for i in range(0, 900)] + [1004.5] * 37 + [999.99, 1011.11]
    for count in (len(vals), len(vals) - 1):
        chunk = vals[:count]
        df = spark.createDataFrame([("x", v) for v in chunk], "k string, v double")
        row = exact_median(df, ["k"], "v").first()
        assert row["count"] == count and row.median == statistics.median(chunk)
