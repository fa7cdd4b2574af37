"""Jobs that publish, load and decode, checked against the jobs and tables they build on."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from golden import SNAPSHOT, raw_tables
from pyspark.sql import functions as F

from firmstat.operators import companies
from firmstat.operators.model import clean_companies, dim_activity, dim_municipality, typed_establishments
from firmstat.plans import jobs, studies
from firmstat.plans.dashboard import REPORT_KEYS, dashboard
from firmstat.plans.pipeline import export, read_exports, read_manifest
from firmstat.session import new_warehouse
from firmstat.sources import staging as stg


def test_dashboard_holds_every_number_of_every_report(spark, sf0001):
    out_dir = new_warehouse(spark, "export")
    states, years = ["SP", "MG"], (2000, 2024)
    found = {(r[0], r[1], r[2], r[3]): r[4] for r in studies.dashboard_build(spark, sf0001, states, (), years, out_dir=out_dir).collect()}
    expected = {}
    for name, keys in REPORT_KEYS.items():
        job = getattr(jobs, name)
        report = job(spark, sf0001) if name in ("domain_share", "highlights") else job(spark, sf0001, states, (), years)
        for row in report.collect():
            item = [None if row[k] is None else str(row[k]) for k in keys] + [None, None]
            numbers = {c: row[c] for c, kind in report.dtypes if c not in keys and kind in ("int", "bigint", "double")}
            expected |= {(name, item[0], item[1], c): None if v is None else float(v) for c, v in numbers.items()}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert value is found[key] is None or math.isclose(value, found[key])


def test_dashboard_needs_no_manifest(spark, sf0001):
    first, second = new_warehouse(spark, "export"), new_warehouse(spark, "export")
    jobs.registry_export(spark, sf0001, out_dir=first)
    for name, df in read_exports(spark, first).items():
        df.coalesce(1).write.parquet(f"{second}/{name}")
    assert read_manifest(spark, second) is None
    assert Counter(dashboard(spark, second).collect()) == Counter(dashboard(spark, first).collect())


def test_export_takes_any_set_of_aggregates(spark):
    facts = spark.range(7)
    own = {"b": spark.range(3), "a": spark.createDataFrame([(None, "x")], "k int, v string")}
    for aggregates in (own, {}):
        out_dir = new_warehouse(spark, "export")
        rows = [tuple(r) for r in export(aggregates, facts, out_dir, None, "today").collect()]
        assert rows == ([("a", 1), ("b", 3)] if aggregates else [])
        manifest = read_manifest(spark, out_dir).first()
        assert manifest.aggregates == dict(rows) and manifest.establishments == 7
        for name, df in aggregates.items():
            assert Counter(spark.read.parquet(f"{out_dir}/{name}").collect()) == Counter(df.collect())


@pytest.fixture()
def landing_area(spark):
    """A made-up snapshot: a good partner archive, one with two bad records, one never closing a quote, and a zip of two files."""
    good = ";".join(f'"{i}"' for i in range(11))
    files = {
        "Socios0": [good, good],
        "Socios1": [good, '"1";"two', 'lines"', good, "1;2"],
        "Socios2": [good, '"open', "1;2"],
        "Socios3": [good],
        "Motivos": ['"01";"one"'],
        "Paises": [],
    }
    lines = [(f"{name}.csv", 10 * i, line) for name, ls in files.items() for i, line in enumerate(ls, 1)]
    listing = [(f"/x/{SNAPSHOT}/{name}.zip", ["a", "b"] if name == "Socios3" else ["a"]) for name in [*files, "Cnaes", "Weird9"]]
    landed = spark.createDataFrame(listing, "path string, members array<string>")
    return landed, spark.createDataFrame(lines, "file_name string, line_number long, line string")


def _staged(spark, warehouse, table):
    return stg.read_staging(spark, warehouse, table).count()


def test_groups_load_beside_what_is_there(spark, landing_area):
    landed, lines = landing_area
    warehouse = new_warehouse(spark)
    parsed = {"activities": spark.createDataFrame([("1", "a"), ("1", "a")], "code string, description string")}
    load = lambda names, **kw: stg.load_group(landed, lines, parsed, warehouse, SNAPSHOT, names, **kw)
    refs = ["Cnaes", "Motivos", "Paises", "Naturezas", "Weird9"]
    rows, failed = load(refs)
    assert {tuple(r.values()) for r in rows} == {("activities", 1, 0, 2), ("status_reasons", 1, 0, 1), ("countries", 1, 0, 0), (None, 0, 1, 0)}
    assert failed == ["Weird9"]
    load(refs)
    assert (_staged(spark, warehouse, "activities"), _staged(spark, warehouse, "status_reasons")) == (4, 2)
    load(["Cnaes"], truncate=True)
    assert (_staged(spark, warehouse, "activities"), _staged(spark, warehouse, "status_reasons")) == (2, 2)
    rows, failed = load([f"Socios{i}" for i in range(10)])
    assert [tuple(r.values()) for r in rows] == [("partners", 1, 3, 2)] and sorted(failed) == ["Socios1", "Socios2", "Socios3"]
    load(["Socios1"], truncate=True)
    assert _staged(spark, warehouse, "partners") == 2
    assert load(["Missing"]) == ([], [])


def test_good_records_are_salvaged_and_bad_ones_set_aside(spark, landing_area):
    landed, lines = landing_area
    warehouse = new_warehouse(spark)
    bad = stg.salvage_archives(landed, lines, warehouse, SNAPSHOT)
    assert sorted(tuple(r) for r in bad.collect()) == [
        ("Socios1", "partners", 20, 2, '"1";"two\nlines"'),
        ("Socios1", "partners", 50, 2, "1;2"),
        ("Socios2", "partners", 20, 1, '"open\n1;2'),
    ]
    assert _staged(spark, warehouse, "partners") == 3
    assert _staged(spark, warehouse, "status_reasons") == 0


def test_load_report_fails_at_the_end_if_strict(spark, sf0001):
    assert jobs.load_report(spark, sf0001, names=["Simples"], strict=True).count() == 1
    with pytest.raises(stg.ArchiveLoadError) as raised:
        jobs.load_report(spark, sf0001, strict=True)
    assert "Socios7" in raised.value.failed


def test_lookups_neither_add_nor_drop_establishments(spark):
    co, est, act, mun = raw_tables(spark)
    est = est.withColumn("status_reason", F.lit("01")).withColumn("country", F.lit("105"))
    lists = [("status_reasons", "01", "B"), ("status_reasons", "01", "A"), ("countries", "01", "no"), ("legal_natures", "2062", "Ltda")]
    lists = spark.createDataFrame(lists, "table_name string, code string, description string")
    more = co.where("company_id = '00000001'").withColumn("legal_name", F.lit("ZETA")).withColumn("capital", F.lit(None).cast("string"))
    found = []
    for companies_, codes in ((co.unionAll(more), act), (co.unionAll(more).unionAll(co), act.unionAll(act))):
        typed = typed_establishments(est, "status_reason", "country")
        model = clean_companies(companies_, SNAPSHOT), dim_activity(codes), dim_municipality(mun)
        found.append(Counter(companies.decoded_register(typed, *model, lists.unionAll(lists)).collect()))
    assert found[0] == found[1] and found[0].total() == est.count()
    first = next(r for r in found[0] if r.establishment_id == "00000001000100")
    assert (first.legal_name, first.legal_nature, first.capital, first.status_reason, first.country) == ("ALFA", "Ltda", 1000.0, "A", None)
    assert (first.activity_name, first.municipality_name) == ("Supermercados", "SAO PAULO")
    assert all(r.legal_name is None for r in found[0] if r.establishment_id > "00000006")
