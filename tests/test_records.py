"""The record scanner against a character-by-character parser of the dialect."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from firmstat.sources.records import scan_records


def brute_force(lines):
    """Reference parser: walk every character, tracking quotes across lines."""
    out, fields, field, in_q, quoted, start = [], [], "", False, False, None
    for number, text in lines:
        if start is None:
            start = number
        else:
            field += "\n"
        j = 0
        while j < len(text):
            ch = text[j]
            if in_q:
                if ch == '"' and j + 1 < len(text) and text[j + 1] == '"':
                    field += '"'
                    j += 2
                    continue
                if ch == '"':
                    in_q = False
                else:
                    field += ch
            elif ch == ";":
                fields.append(field or None)
                field, quoted = "", False
            elif ch == '"' and field == "" and not quoted:
                in_q = quoted = True
            else:
                field += ch
            j += 1
        if not in_q:
            fields.append(field or None)
            out.append((start, len(fields), tuple(fields)))
            fields, field, quoted, start = [], "", False, None
    if start is not None:
        fields.append(field or None)
        out.append((start, len(fields), tuple(fields)))
    return out


# Made-up register lines covering the dialect's corner cases.
ODD_LINES = [
    '"A ""B"" C";x',
    '"semi;colon";"two',
    'lines";end',
    '"SÃO\\";next',
    '"";;" x "',
    "",
    ";",
    "a;",
    '"x";"y"',
    '"""";q',
    '"open',
    "",
    'still";done',
    "plain\\;text",
]


def _scan(spark, named_lines):
    rows = [(f, n, text) for f, lines in named_lines.items() for n, text in lines]
    df = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    return sorted((r.file_name, r.line_number, r.field_count, tuple(r.fields)) for r in scan_records(df).collect())


def test_odd_lines(spark):
    numbered = list(zip(range(10, 10 * (len(ODD_LINES) + 1), 10), ODD_LINES))
    got = _scan(spark, {"Odd.csv": numbered})
    expected = sorted(("Odd.csv", s, n, f) for s, n, f in brute_force(numbered))
    assert got == expected
    as_dict = {g[1]: g[3] for g in got}
    assert as_dict[10] == ('A "B" C', "x")
    assert as_dict[20] == ("semi;colon", "two\nlines", "end")
    assert as_dict[40] == ("SÃO\\", "next")
    assert as_dict[50] == (None, None, " x ")
    assert as_dict[70] == (None, None)


def test_records_span_block_edges(spark):
    # Two-line records start on multiples of 3, so with 4-line blocks many cross a block edge; the file
    # starts with a stray quote in a plain field and ends inside an unclosed quote.
    lines = [(n, f'"r{n}";"start') if n % 3 == 0 else (n, f'end{n}";z') if n % 3 == 1 else (n, f"{n};plain") for n in range(1, 40)]
    got = [(g[1], g[2], g[3]) for g in sorted(
        (r.file_name, r.line_number, r.field_count, tuple(r.fields))
        for r in scan_records(
            spark.createDataFrame([("F.csv", n, t) for n, t in lines], "file_name string, line_number long, line string"),
            block_lines=4,
        ).collect()
    )]
    assert got == sorted(brute_force(lines))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=list('ab;"'), max_size=7), min_size=1, max_size=25))
def test_malformed_lines_match_brute_force(spark, texts):
    # Random made-up lines with quotes anywhere, in blocks of 3 lines.
    numbered = [(2 * i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([("M.csv", n, t) for n, t in numbered], "file_name string, line_number long, line string")
    got = sorted((r.line_number, r.field_count, tuple(r.fields)) for r in scan_records(df, block_lines=3).collect())
    assert got == sorted(brute_force(numbered))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_source_lines_table(spark, data_root, scale):
    path = str(data_root / scale / "source_lines.parquet")
    table = pq.read_table(path).to_pandas().sort_values(["file_name", "line_number"])
    expected = []
    for name, group in table.groupby("file_name"):
        expected += [(name, int(s), n, f) for s, n, f in brute_force(list(zip(group.line_number, group.line)))]
    got = [(r.file_name, r.line_number, r.field_count, tuple(r.fields)) for r in scan_records(spark.read.parquet(path)).collect()]
    assert sorted(got) == sorted(expected)
