"""Each query with reference SQL gives the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest

from firmstat.plans import jobs
from firmstat.reference import reference_sql

TABLES = ["activity_codes", "municipality_codes", "company_rows", "establishment_rows", "source_lines", "landed_files"]
SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def _folders(data_root: Path):
    out = [data_root / "sf0.01"]
    if (data_root / "odd").is_dir():
        out.append(data_root / "odd")
    elif (data_root.parent / "odd").is_dir():
        out.append(data_root.parent / "odd")
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[str(folder)] = con
    return cons


def test_every_sql_has_a_job():
    assert SQL
    for name in SQL:
        assert callable(getattr(jobs, name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, name):
    for folder, con in duck.items():
        got = _sorted(getattr(jobs, name)(spark, folder).collect())
        expected = _sorted(con.execute(SQL[name]).fetchall())
        assert got == expected, f"{name} differs on {folder}"
