"""Scalar column helpers on edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from firmstat.functions.codes import STATUS_LABELS
from firmstat.functions.columns import (
    blank_to_null,
    compose_id,
    decode_code,
    email_domain,
    parse_compact_date,
    parse_decimal_comma,
    shorten_label,
    title_case,
    title_label,
)
from firmstat.operators.filters import filter_real_names


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_compact_dates(spark):
    got = _one(spark, parse_compact_date, ["20240229", "18910101", "20990101", "0", "00000000", "20230230", "", None, "2024011", " 2024010"])
    assert got == [dt.date(2024, 2, 29), dt.date(1891, 1, 1), dt.date(2099, 1, 1), None, None, None, None, None, None, None]


def test_dates_before_year_one_and_trailing_line_feeds_are_null(spark):
    assert _one(spark, parse_compact_date, ["00000101", "20240229\n", "00010101"]) == [None, None, dt.date(1, 1, 1)]
    assert _one(spark, parse_decimal_comma, ["1500,00\n", "1500\n", "\n"]) == [None, None, None]


def test_decimal_comma(spark):
    got = _one(spark, parse_decimal_comma, ["1000,50", "000000001000,00", "1.000,50", "abc", "-", "", None, "-5,5", "1e5", "NaN", "Infinity", ",5", "5,", "+7"])
    assert got == [1000.5, 1000.0, None, None, None, None, None, -5.5, None, None, None, None, None, 7.0]


def test_blank_to_null(spark):
    assert _one(spark, blank_to_null, ["  a  ", "   ", "", None]) == ["a", None, None, None]
    assert _one(spark, lambda c: blank_to_null(c, trim=False), [" ", "", "SP"]) == [" ", None, "SP"]


def test_decode_status_passes_unknown_codes(spark):
    got = _one(spark, lambda c: decode_code(c, STATUS_LABELS), ["01", "02", "03", "04", "08", "99", None])
    assert got == ["Nula", "Ativa", "Suspensa", "Inapta", "Baixada", "99", None]


def test_compose_id_null_when_any_part_null(spark):
    df = spark.createDataFrame([("00000001", "0001", "00"), ("00000002", None, "00")], "a string, b string, c string")
    assert [r[0] for r in df.select(compose_id("a", "b", "c")).collect()] == ["00000001000100", None]


def test_email_domain(spark):
    assert _one(spark, email_domain, ["a@B.com", "a@b@c", "a@", "x"]) == ["b.com", "b", "", ""]


def test_title_case(spark):
    got = _one(spark, title_case, ["SANTA BARBARA D'OESTE", "EMBU-GUACU", "3M A.B", "são joão", "padaria  sol"])
    assert got == ["Santa Barbara D'Oeste", "Embu-Guacu", "3M A.B", "São João", "Padaria  Sol"]
    df = spark.createDataFrame([("SAO PAULO", "SP")], "n string, s string")
    assert df.select(title_label("n", "s")).first()[0] == "Sao Paulo (SP)"


def test_shorten_label(spark):
    long = "Comércio varejista de mercadorias em geral, com predominância de produtos alimentícios"
    got = _one(spark, shorten_label, [long, "short"])
    assert got[0] == long[:32].rstrip() + "… " + long[-16:].lstrip()
    assert got[1] == "short"


def test_real_names(spark):
    df = spark.createDataFrame([(v,) for v in ["AÇÃ", "12ABC", "×÷×", "****", "A B C", "ab", None]], "n string")
    assert sorted(r[0] for r in filter_real_names(df, "n").collect()) == sorted(["AÇÃ", "12ABC", "×÷×"])
