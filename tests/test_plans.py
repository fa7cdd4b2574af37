"""Physical plan shape: dimensions broadcast, snapshot filter pushed to the scan, no Python in SQL stages."""

from __future__ import annotations

import contextlib
import io

from firmstat.operators import aggregates as agg
from firmstat.plans import jobs


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_dimension_joins_broadcast_and_filters_push_down(spark, sf001):
    m = jobs.load_model(spark, sf001)
    text = plan(agg.monthly_openings(m.establishments, m.dim_activity, "2026-07-12"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,2026-07-12)" in text
    assert "SortMergeJoin" not in text


def test_no_python_evaluation_in_model_and_aggregates(spark, sf001):
    m = jobs.load_model(spark, sf001)
    frames = agg.build_aggregates(m.establishments, m.companies, m.dim_activity, m.dim_municipality, "2026-07-12")
    for name, df in frames.items():
        text = plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in text, name


def test_scan_reads_only_needed_columns(spark, sf001):
    m = jobs.load_model(spark, sf001)
    text = plan(agg.status_counts(m.establishments, m.dim_activity))
    scan = [line for line in text.splitlines() if "establishment_rows" in line][0]
    assert "ReadSchema: struct<status:string,activity_code:string,state:string,snapshot:string>" in scan or (
        "trade_name" not in scan and "email" not in scan
    )
