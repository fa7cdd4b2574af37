"""Archive extraction with real zips in a temporary folder, and the records of the extracted lines."""

from __future__ import annotations

import zipfile

from firmstat.sources.archives import archive_extract, archive_lines
from firmstat.sources.records import scan_records


def make_zip(path, members: dict[str, bytes]):
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)


def test_extract_decodes_latin1_and_reuses_output(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up code-list records exercising quotes, a trailing backslash and line breaks.
    text = '"00000001";"SÃO\\";"A ""B"" C"\r\n"00000002";"x;y";"two\nlines"\n'
    make_zip(landing / "Motivos.zip", {"MOTIVOS.CSV": text.encode("latin-1")})
    make_zip(landing / "Paises.zip", {"A.CSV": b"1;a\n", "B.CSV": b"2;b\n"})
    make_zip(landing / "Naturezas.zip", {})
    archives = spark.createDataFrame(
        [(n, str(landing / f"{n}.zip")) for n in ("Motivos", "Paises", "Naturezas")], "archive string, path string"
    )
    out = tmp_path / "text"
    got = {r.archive: r for r in archive_extract(archives, str(out)).collect()}
    assert got["Motivos"].status == "extracted"
    assert got["Paises"].status == "failed" and "2 members" in got["Paises"].error
    assert got["Naturezas"].status == "failed" and "0 members" in got["Naturezas"].error
    assert (out / "Motivos.csv").read_bytes() == text.encode("utf-8")
    again = {r.archive: r.status for r in archive_extract(archives, str(out)).collect()}
    assert again["Motivos"] == "reused"
    assert sorted(p.name for p in out.iterdir()) == ["Motivos.csv"]


def test_records_of_extracted_lines(spark, tmp_path):
    # Made-up code-list records, one per dialect corner case.
    good = '"01";"A ""B"" C"\r\n"02";"semi;colon"\n"03";"line\nbreak"\n"04";"SÃO\\"\n"05";""\n"06";" x "\n'
    make_zip(tmp_path / "Motivos.zip", {"MOTIVOS.CSV": good.encode("latin-1")})
    make_zip(tmp_path / "Paises.zip", {"PAISES.CSV": b'"1";"a";"extra"\n"2";"b"'})
    archives = spark.createDataFrame([(n, str(tmp_path / f"{n}.zip")) for n in ("Motivos", "Paises")], "archive string, path string")
    paths = [r.lines_path for r in archive_lines(archives, str(tmp_path / "lines")).collect()]
    rows = {(r.file_name, r.fields[0]): r.fields[1:] for r in scan_records(spark.read.parquet(*paths)).collect()}
    assert rows == {
        ("Motivos.csv", "01"): ['A "B" C'],
        ("Motivos.csv", "02"): ["semi;colon"],
        ("Motivos.csv", "03"): ["line\nbreak"],
        ("Motivos.csv", "04"): ["SÃO\\"],
        ("Motivos.csv", "05"): [None],
        ("Motivos.csv", "06"): [" x "],
        ("Paises.csv", "1"): ["a", "extra"],
        ("Paises.csv", "2"): ["b"],
    }


def test_extracted_lines_come_in_groups(tmp_path, monkeypatch):
    import pyarrow.parquet as pq

    from firmstat.sources import archives

    monkeypatch.setattr(archives, "GROUP_LINES", 10)
    make_zip(tmp_path / "Motivos.zip", {"MOTIVOS.CSV": b"\n".join(b"%d;x" % i for i in range(25))})
    _, path, status, _ = archives.extract_one("Motivos", str(tmp_path / "Motivos.zip"), str(tmp_path), "parquet", archives.write_lines)
    assert status == "extracted" and pq.ParquetFile(path).num_row_groups == 3
    table = pq.read_table(path).to_pydict()
    assert table["line_number"] == list(range(25)) and table["line"] == [f"{i};x" for i in range(25)]


def test_a_blank_line_fails_a_landed_archive_as_it_fails_listed_lines(spark, tmp_path):
    from firmstat.plans import jobs
    from firmstat.sources.staging import load_report, read_staging

    folder = tmp_path / "landing" / "2026-07-12"
    folder.mkdir(parents=True)
    make_zip(folder / "Motivos.zip", {"MOTIVOS.CSV": b'"1";"a"\n\n"2";"b"\n'})
    make_zip(folder / "Paises.zip", {"PAISES.CSV": b'"1";"a"\n"2";"b"\n'})
    warehouse = str(tmp_path / "w")
    landed = {r.archive: (r.outcome, r.rows, r.error) for r in jobs.ingest_landing(spark, str(tmp_path / "landing"), warehouse).collect()}
    lines = [("Motivos.csv", n, line) for n, line in enumerate(['"1";"a"', "", '"2";"b"'])]
    lines += [("Paises.csv", n, line) for n, line in enumerate(['"1";"a"', '"2";"b"'])]
    listing = spark.createDataFrame(
        [(f"landing/2026-07-12/{n}.zip", [f"{n.upper()}.CSV"]) for n in ("Motivos", "Paises")], "path string, members array<string>"
    )
    listed = load_report(listing, spark.createDataFrame(lines, "file_name string, line_number bigint, line string"), "2026-07-12")
    assert landed == {r.archive: (r.outcome, r.rows, r.error) for r in listed.collect()}
    assert landed["Motivos"][0] == "failed" and landed["Paises"][:2] == ("loaded", 2)
    assert read_staging(spark, warehouse, "status_reasons").count() == 0
    alone = jobs.ingest_landing(spark, str(tmp_path / "landing"), str(tmp_path / "alone"), name="Paises").collect()
    assert [(r.archive, r.rows) for r in alone] == [("Paises", 2)]
    assert jobs.ingest_landing(spark, str(tmp_path / "landing"), str(tmp_path / "none"), group="empresas").count() == 0


def test_ingest_from_landing_folder(spark, tmp_path):
    from firmstat.plans import jobs
    from firmstat.sources.staging import ArchiveLoadError, read_staging

    root = tmp_path / "landing"
    old, new = root / "2026-06-14", root / "2026-07-12"
    old.mkdir(parents=True)
    new.mkdir(parents=True)
    # Made-up register records, encoded as the register publishes them (Latin-1).
    partner = '"00000001";"2";"JOÃO";"***1**";"22";"20200101";;"***000000**";;"00";"3"\n'
    make_zip(old / "Socios0.zip", {"SOCIOS0.CSV": partner.encode("latin-1")})
    make_zip(new / "Socios0.zip", {"SOCIOS0.CSV": (partner * 3).encode("latin-1")})
    make_zip(new / "Socios1.zip", {"SOCIOS1.CSV": (partner + '"00000002";"2";"SHORT"\n').encode("latin-1")})
    make_zip(new / "Motivos.zip", {"A.CSV": b'"01";"A"\n', "B.CSV": b'"02";"B"\n'})
    make_zip(new / "Simples.zip", {"SIMPLES.CSV": '"00000001";"S";"2020";"0";"N";"0";"0"\n'.encode("latin-1")})
    make_zip(new / "Naturezas.zip", {"NATUREZAS.CSV": '"2062";"Sociedade\nLimitada"\n'.encode("latin-1")})
    (new / "Simples.zip.part").write_bytes(b"partial")
    warehouse = str(tmp_path / "w")
    report = {r.archive: (r.table_name, r.outcome, r.rows) for r in jobs.ingest_landing(spark, str(root), warehouse).collect()}
    assert report["Socios0"] == ("partners", "loaded", 3)
    assert report["Simples"] == ("tax_regime", "loaded", 1)
    assert report["Naturezas"] == ("legal_natures", "loaded", 1)
    assert report["Socios1"][1] == "failed" and report["Motivos"][1] == "failed"
    partners = read_staging(spark, warehouse, "partners").collect()
    assert len(partners) == 3 and {p.partner_name for p in partners} == {"JOÃO"} and {p.snapshot for p in partners} == {"2026-07-12"}
    assert read_staging(spark, warehouse, "legal_natures").first().description == "Sociedade\nLimitada"
    try:
        jobs.ingest_landing(spark, str(root), warehouse, truncate=True, strict=True)
        raise AssertionError("expected the run to fail at the end")
    except ArchiveLoadError as exc:
        assert set(exc.failed) == {"Socios1", "Motivos"}
    assert read_staging(spark, warehouse, "partners").count() == 3


def test_refresh_from_landing_zips_to_reports(spark, tmp_path):
    import datetime as dt

    from golden import ACTIVITIES, COMPANIES, ESTABLISHMENTS, MUNICIPALITIES

    from firmstat.plans import jobs
    from firmstat.sources.layouts import LAYOUTS

    def csv(rows):
        def line(r):
            return ";".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r)

        return ("\n".join(line(r) for r in rows) + "\n").encode("latin-1")

    companies = [(f"{c:08d}", name, "2062", "49", capital, "01", None) for c, name, capital in COMPANIES]
    establishments, branch = [], {}
    for c, office, trade, status, sdate, start, activity, state, mun, email in ESTABLISHMENTS:
        branch[c] = branch.get(c, 0) + 1
        values = dict.fromkeys(LAYOUTS["establishments"])
        values.update(
            company_id=f"{c:08d}", branch_number=f"{branch[c]:04d}", check_digits="00", office_type=office,
            trade_name=trade, status=status, status_date=sdate, start_date=start, activity_code=activity,
            state=state, municipality_code=mun, email=email,
        )
        establishments.append(tuple(values[k] for k in LAYOUTS["establishments"]))
    folder = tmp_path / "landing" / "2026-07-12"
    folder.mkdir(parents=True)
    # The hand-made register of the golden tests, published as the register's zipped CSVs.
    make_zip(folder / "Cnaes.zip", {"CNAES.CSV": csv(ACTIVITIES)})
    make_zip(folder / "Municipios.zip", {"MUNICIPIOS.CSV": csv(MUNICIPALITIES)})
    make_zip(folder / "Empresas0.zip", {"EMPRESAS0.CSV": csv(companies)})
    make_zip(folder / "Estabelecimentos0.zip", {"ESTABELECIMENTOS0.CSV": csv(establishments)})
    warehouse = str(tmp_path / "w")
    row = jobs.refresh_from_landing(spark, str(tmp_path / "landing"), warehouse).first()
    assert row.export_date == dt.date(2026, 7, 12) and row.snapshot == "2026-07-12"
    assert row.establishments == 9
    counts = dict(row.aggregates)
    assert counts["monthly_openings"] == 5 and counts["median_capital"] == 1 and counts["registry_cube"] == 7
    median = spark.read.parquet(f"{warehouse}/export/median_capital").collect()
    assert [(r.sector, r.companies, r.median_capital) for r in median] == [("Comércio", 2, 1501.0)]


def test_one_damaged_archive_spoils_no_other(spark, tmp_path):
    import zipfile

    for name in ("Good", "Bad"):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as package:
            package.writestr("data", '"1";"a"\n' * 5000)
    # Deliberately corrupted for the test: bytes inside the compressed data.
    data = bytearray((tmp_path / "Bad.zip").read_bytes())
    data[40:60] = b"\xff" * 20
    (tmp_path / "Bad.zip").write_bytes(data)
    archives = spark.createDataFrame([(n, str(tmp_path / f"{n}.zip")) for n in ("Good", "Bad")], "archive string, path string")
    from firmstat.sources.archives import archive_extract

    found = {r.archive: r.status for r in archive_extract(archives, str(tmp_path / "out")).collect()}
    assert found == {"Good": "extracted", "Bad": "failed"}
    assert [p.name for p in (tmp_path / "out").iterdir() if not p.name.startswith(".")] == ["Good.csv"]
