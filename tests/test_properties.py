"""Property tests: the record scanner round-trips random records; title case agrees with str.title."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from firmstat.functions.columns import title_case
from firmstat.sources.records import scan_records

quoted_text = st.text(alphabet=list('ab ;"\n\\ÇÃé'), min_size=1, max_size=8)
plain_text = st.text(alphabet=list("abXY 09-\\é"), min_size=1, max_size=8)
field = st.one_of(st.none(), quoted_text.map(lambda s: ("q", s)), plain_text.map(lambda s: ("p", s)))
record = st.lists(field, min_size=1, max_size=6)


def encode(fields) -> str:
    out = []
    for f in fields:
        if f is None:
            out.append("")
        elif f[0] == "q":
            out.append('"' + f[1].replace('"', '""') + '"')
        else:
            out.append(f[1])
    return ";".join(out)


def decode(fields):
    return tuple(None if f is None else f[1] for f in fields)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=12), st.lists(st.integers(1, 5), min_size=60, max_size=60))
def test_records_round_trip(spark, records, gaps):
    rows, expected, number, g = [], [], 0, iter(gaps * 10)
    for fields in records:
        lines = encode(fields).split("\n")
        number += next(g)
        expected.append((number, len(fields), decode(fields)))
        for i, line in enumerate(lines):
            if i:
                number += next(g)
            rows.append(("R.csv", number, line))
    df = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    got = sorted((r.line_number, r.field_count, tuple(r.fields)) for r in scan_records(df, block_lines=3).collect())
    assert got == sorted(expected)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=list("abcXYZ çÃÉ'-.0912"), max_size=15), min_size=1, max_size=20))
def test_title_case_matches_str_title(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(title_case("n")).collect()]
    assert got == [n.title() for n in names]
