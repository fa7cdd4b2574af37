"""Landing selection, per-archive validation and staging writes on small hand-made listings."""

from __future__ import annotations

import datetime as dt

import pytest

from firmstat.sources import landing
from firmstat.sources import staging as stg
from firmstat.sources.landing import NoSnapshotError

T = dt.datetime(2026, 7, 12, 10, 0, 0)
LISTING = "path string, size_bytes long, modified timestamp, members array<string>"


def listing(spark, rows):
    return spark.createDataFrame([(p, 1, T, m) for p, m in rows], LISTING)


def lines_df(spark, files):
    rows = [(f, i + 1, text) for f, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


@pytest.fixture
def landed(spark):
    return listing(
        spark,
        [
            ("/landing/2026-06-14/Socios0.zip", ["SOCIOS0.CSV"]),
            ("/landing/2026-07-12/Socios0.zip", ["SOCIOS0.CSV"]),
            ("/landing/2026-07-12/Socios1.zip", ["SOCIOS1.CSV"]),
            ("/landing/2026-07-12/Motivos.zip", ["A.CSV", "B.CSV"]),
            ("/landing/2026-07-12/Paises.zip", []),
            ("/landing/2026-07-12/Simples.zip", ["SIMPLES.CSV"]),
            ("/landing/2026-07-12/Simples.zip.part", None),
            ("/landing/2026-07-12/empresas1.zip", ["EMPRESAS1.CSV"]),
            ("/landing/2026-07-12/Extras0.zip", ["EXTRAS0.CSV"]),
            ("/landing/2026-07-12/Leiaute.pdf", None),
            ("/landing/tmp/Socios9.zip", ["SOCIOS9.CSV"]),
        ],
    )


# Made-up partner and tax-regime records; Socios1 has one record with too few fields.
PARTNER = '"00000001";"2";"NAME";"***1**";"22";"20200101";;"***000000**";;"00";"3"'
FILES = {
    "Socios0.csv": [PARTNER, PARTNER.replace("NAME", "TWO\nLINES").split("\n")[0], "LINES" + PARTNER.split("NAME")[1]],
    "Socios1.csv": [PARTNER, '"00000002";"2";"SHORT"'],
    "Simples.csv": ['"00000001";"S";"20200101";"00000000";"N";"00000000";"00000000"'],
    "Motivos.csv": ['"01";"A"'],
    "Extras0.csv": ['"x";"y"'],
}


def test_snapshot_select(spark, landed):
    got = landing.snapshot_select(landed).collect()
    assert {r.snapshot for r in got} == {"2026-07-12"} and len(got) == 9
    assert landing.snapshot_select(landed, "2026-06-14").count() == 1
    assert landing.snapshot_select(landed, "1999-01-01").count() == 0
    with pytest.raises(NoSnapshotError):
        landing.snapshot_select(listing(spark, [("/landing/tmp/x.zip", None)]))


def test_shard_select(landed):
    got = {r.archive for r in landing.shard_select(landed, group="socios").collect()}
    assert got == {"Socios0", "Socios1"}
    assert [r.archive for r in landing.shard_select(landed, name="Extras0").collect()] == ["Extras0"]
    assert landing.shard_select(landed, group="empresas").count() == 0
    with pytest.raises(ValueError):
        landing.shard_select(landed, group="nope")


def test_file_routing(landed):
    got = {r.path.rsplit("/", 1)[1]: (r.prefix, r.table_name, r.known) for r in landing.file_routing(landed).collect()}
    assert got["Socios1.zip"] == ("Socios", "partners", True)
    assert got["empresas1.zip"] == ("empresas", None, False)
    assert got["Extras0.zip"] == ("Extras", None, False)
    assert "Simples.zip.part" not in got and "Leiaute.pdf" not in got


def test_load_report(spark, landed):
    report = stg.load_report(landed, lines_df(spark, FILES), names=["Socios0", "Socios1", "Simples", "Motivos", "Paises", "Extras0", "Socios5"])
    got = {r.archive: (r.table_name, r.outcome, r.rows) for r in report.collect()}
    assert got["Socios0"] == ("partners", "loaded", 2)
    assert got["Simples"] == ("tax_regime", "loaded", 1)
    assert got["Socios1"][1:] == ("failed", None)
    assert got["Motivos"][1:] == ("failed", None)
    assert got["Paises"][1:] == ("failed", None)
    assert got["Extras0"] == (None, "failed", None)
    assert "Socios5" not in got
    errors = {r.archive: r.error for r in report.collect()}
    assert all(errors[a] for a in ("Socios1", "Motivos", "Paises", "Extras0")) and errors["Socios0"] is None


def test_staging_load_append_and_truncate(spark, tmp_path, sf0001):
    companies = spark.read.parquet(f"{sf0001}/company_rows.parquet")
    establishments = spark.read.parquet(f"{sf0001}/establishment_rows.parquet")
    expected = {(r[0], r[1]): r[2] for r in companies.groupBy("snapshot").count().selectExpr("'companies'", "snapshot", "count").collect()}
    expected.update({(r[0], r[1]): r[2] for r in establishments.groupBy("snapshot").count().selectExpr("'establishments'", "snapshot", "count").collect()})
    warehouse = str(tmp_path / "w")
    first = {(r.table_name, r.snapshot): r.rows for r in stg.staging_load(companies, establishments, warehouse).collect()}
    assert first == expected
    twice = {(r.table_name, r.snapshot): r.rows for r in stg.staging_load(companies, establishments, warehouse).collect()}
    assert twice == {k: 2 * v for k, v in expected.items()}
    latest = companies.where("snapshot = '2026-07-12'")
    stg.write_staging(latest.select(*companies.columns), warehouse, "companies", truncate=True)
    stored = {r.snapshot: r["count"] for r in stg.read_staging(spark, warehouse, "companies").groupBy("snapshot").count().collect()}
    assert stored["2026-07-12"] == expected[("companies", "2026-07-12")]
    assert stored["2026-06-14"] == 2 * expected[("companies", "2026-06-14")]
    raw = stg.read_staging(spark, warehouse, "companies").where("snapshot = '2026-07-12'")
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, latest.select(*raw.columns).collect()))


def test_ingest_keeps_failed_archives_out(spark, tmp_path, landed):
    warehouse = str(tmp_path / "w")
    parsed = {
        "companies": spark.createDataFrame([], "company_id string, legal_name string, legal_nature string, officer_qualification string, capital string, size string, federative_entity string, snapshot string"),
    }
    result = stg.ingest_snapshot(landed, lines_df(spark, FILES), parsed, warehouse)
    assert result.snapshot == "2026-07-12"
    assert set(result.failed) == {"Socios1", "Motivos", "Paises"}
    assert result.rows["partners"] == 2 and result.rows["tax_regime"] == 1 and result.rows["status_reasons"] == 0
    partners = stg.read_staging(spark, warehouse, "partners").collect()
    assert len(partners) == 2 and {p.partner_name for p in partners} == {"NAME", "TWO\nLINES"}
    assert stg.read_staging(spark, warehouse, "status_reasons").count() == 0
