"""Rebuild, quality report, export and manifest: what is written reads back as what was computed."""

from __future__ import annotations

import datetime as dt

from firmstat.operators.aggregates import AGGREGATE_NAMES
from firmstat.plans import jobs
from firmstat.operators import reports as rep
from firmstat.plans.pipeline import read_exports, read_manifest


def test_transform_counts_match_queries(spark, tmp_path, sf0001):
    counts = {r.table_name: r.rows for r in jobs.registry_transform(spark, sf0001, warehouse=str(tmp_path / "w")).collect()}
    assert len(counts) == 15
    for name in AGGREGATE_NAMES:
        assert counts[name] == getattr(jobs, name)(spark, sf0001).count(), name
    assert counts["establishments"] == jobs.clean_establishments(spark, sf0001).count()
    again = {r.table_name: r.rows for r in jobs.registry_transform(spark, sf0001, warehouse=str(tmp_path / "w")).collect()}
    assert again == counts


def test_export_round_trip_and_manifest(spark, tmp_path, sf0001):
    out = str(tmp_path / "export")
    written = {r.name: r.rows for r in jobs.registry_export(spark, sf0001, out_dir=out).collect()}
    assert sorted(written) == sorted(AGGREGATE_NAMES)
    for name in ("monthly_openings", "median_capital", "registry_cube"):
        back = spark.read.parquet(f"{out}/{name}")
        fresh = getattr(jobs, name)(spark, sf0001)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
    manifest = read_manifest(spark, out).first()
    assert manifest.export_date == dt.date(2026, 7, 12) and manifest.snapshot == ""
    assert dict(manifest.aggregates) == written
    assert read_manifest(spark, str(tmp_path / "missing")) is None
    published = read_exports(spark, out)
    assert sorted(published) == sorted(AGGREGATE_NAMES)
    trend = rep.openings_trend(published["monthly_openings"])
    assert sorted(map(tuple, trend.collect())) == sorted(map(tuple, jobs.openings_trend(spark, sf0001).collect()))


def test_quality_report_stored(spark, tmp_path, sf0001):
    report = jobs.quality_report(spark, sf0001, warehouse=str(tmp_path / "q"))
    names = {r.check_name for r in report.collect()}
    assert names == {"row_count", "null_start_date_pct", "orphan_activity_codes", "status"}


def test_monthly_refresh_manifest(spark, tmp_path, sf0001):
    row = jobs.monthly_refresh(spark, sf0001, warehouse=str(tmp_path / "r")).first()
    assert row.snapshot == "2026-07-12"
    assert row.establishments == jobs.clean_establishments(spark, sf0001).count()
    assert dict(row.aggregates)["status_counts"] == jobs.status_counts(spark, sf0001).count()
