"""Company groups, owners, profiles and activity bundles against plain searches over small made-up registers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmstat.operators import bundles, companies
from firmstat.operators.bundles import activity_bundles
from firmstat.session import stored, stored_by

CO = "company_id string, legal_name string, legal_nature string, capital double, size string"
EST = "company_id string, establishment_id string, status string, is_head_office boolean, start_date date, state string, email string"
PARTNERS = "company_id string, partner_type string, partner_name string, partner_tax_id string, age_band string"
REGIME = "company_id string, simples_option string, mei_option string"


def _id(i: int) -> str:
    return f"{i:08d}"


@pytest.fixture(scope="module", params=[1, 2])
def register(spark, request):
    draw = random.Random(request.param)
    co = [(_id(i), f"N{i}", None, float(i % 3), "x") for i in range(120)]
    co += co[:10] + [(_id(3), "other", "1", None, None), (_id(3), None, None, float("nan"), None)]
    est = []
    for i in range(200):
        email = draw.choice([None, None, "no", f"E{draw.randrange(90)}@x", f"e{draw.randrange(90)}@X"])
        opened = draw.choice([None, dt.date(2000 + i % 20, 1, 1)])
        est.append((_id(draw.randrange(130)), str(i), draw.choice(["Ativa", "Baixada", None]), draw.random() < 0.7, opened, draw.choice(["SP", None]), email))
    est += est[:30]
    partners = []
    for _ in range(140):
        kind = draw.choice("122")
        tax = _id(draw.randrange(125)) + "000199" if kind == "1" else draw.choice([None, f"***{draw.randrange(60)}**"])
        partners.append((draw.choice([None] + [_id(draw.randrange(125))] * 20), kind, draw.choice([None, "P", "Q"]), tax, draw.choice([None, "4"])))
    partners += partners[:20]
    regime = [(_id(draw.randrange(130)), draw.choice(["S", "N", None]), draw.choice(["S", "N", None])) for _ in range(90)]
    tables = {"co": (co, CO), "est": (est, EST), "partners": (partners, PARTNERS), "regime": (regime, REGIME)}
    return {k: rows for k, (rows, _) in tables.items()}, {k: spark.createDataFrame(rows, schema) for k, (rows, schema) in tables.items()}


def test_groups_equal_a_graph_search(register):
    rows, df = register
    known = {r[0] for r in rows["co"]}
    ties = defaultdict(set)
    for r in rows["est"]:
        if r[6] and "@" in r[6] and r[0] in known:
            ties["mail", r[6].lower()].add(r[0])
    near = defaultdict(set)
    for c, kind, name, tax, _ in rows["partners"]:
        if c in known and name is not None and tax is not None:
            ties["partner", name, tax].add(c)
        if c in known and kind == "1" and tax[:8] in known:
            near[c].add(tax[:8])
            near[tax[:8]].add(c)
    for members in ties.values():
        for c in members:
            near[c] |= members
    expected = {}
    for c in sorted(known):
        if c not in expected:
            group, waiting = {c}, [c]
            while waiting:
                new = near[waiting.pop()] - group
                group |= new
                waiting += new
            expected.update(dict.fromkeys(group, (c, len(group))))
    found = companies.related_companies(df["co"], df["est"], df["partners"]).collect()
    assert len(found) == len(known)
    assert {r.company_id: (r.group_id, r.companies) for r in found} == expected
    assert max(n for _, n in expected.values()) > 5


def test_an_address_shared_by_many_companies_ties_them_all(spark):
    many = spark.range(30000).select(F.format_string("%08d", "id").alias("company_id"))
    est = many.select("company_id", F.lit("One@x").alias("email"))
    partners = spark.createDataFrame([], PARTNERS)
    groups = companies.related_companies(many, est, partners).groupBy("group_id", "companies").count().collect()
    assert [tuple(r) for r in groups] == [("00000000", 30000, 30000)]


def test_owners_equal_a_walk_over_the_links(register):
    rows, df = register
    records = [r for r in rows["partners"] if r[0] is not None]
    known = {r[0] for r in records}
    own, links = defaultdict(set), defaultdict(set)
    for c, kind, name, tax, _ in records:
        if kind == "1" and tax[:8] in known:
            links[c].add(tax[:8])
        else:
            own[c].add((name, tax))
    expected = set()
    for c in known:
        seen, level, steps, owners = {c}, {c}, 1, {}
        while level:
            for at in level:
                for owner in own[at]:
                    owners.setdefault(owner, steps)
            level = set().union(*(links[at] for at in level)) - seen
            seen |= level
            steps += 1
        expected |= {(c, *owner, n) for owner, n in owners.items()}
    found = [tuple(r) for r in companies.ultimate_owners(df["partners"]).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert max(r[3] for r in expected) > 2


def test_people_stay_out_of_the_join_that_follows_ownership(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(companies, "stored", lambda df, name: kept.setdefault(name, df) and stored(df, name))
    rows = [("00000001", "2", f"P{i}", str(i), None) for i in range(50)] + [("00000002", "1", "N1", "00000001", None)]
    assert companies.ultimate_owners(spark.createDataFrame(rows, PARTNERS)).count() == 100
    assert kept["led"].count() == 1


def test_profiles_equal_looking_everything_up(register):
    rows, df = register
    stored = [stored_by(df[k], "company_id", k, 4) for k in ("co", "est", "partners", "regime")]
    profile = companies.company_profile(*stored)
    found = Counter(tuple("nan" if v != v else v for v in r) for r in profile.collect())
    expected = Counter()
    for r in {tuple("nan" if v != v else v for v in r) for r in rows["co"]}:
        est = [e for e in rows["est"] if e[0] == r[0]]
        opened = [e[4] for e in est if e[4]]
        regime = [x for x in rows["regime"] if x[0] == r[0]]
        counts = len({e[1] for e in est}), len({e[1] for e in est if e[2] == "Ativa"}), min(opened, default=None)
        partners = sum(p[0] == r[0] for p in rows["partners"])
        expected[(*r, *counts, partners, any(x[1] == "S" for x in regime), any(x[2] == "S" for x in regime))] += 1
    assert found == expected


def test_files_stored_by_company_join_without_a_shuffle(spark, register):
    _, df = register
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profile = companies.company_profile(*[stored_by(df[k], "company_id", k, 4) for k in ("co", "est", "partners", "regime")])
        assert "Exchange" not in profile._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_partner_counts_and_tax_regime(register):
    rows, df = register
    found = {(r[0], r[1]): r[2] for r in companies.partner_counts(df["partners"]).collect()}
    assert found == Counter((r[0], r[4]) for r in rows["partners"])
    active = defaultdict(set)
    for c, _, status, head, _, state, _ in rows["est"]:
        if status == "Ativa" and head:
            active[state].add(c)
    simple = {r[0] for r in rows["regime"] if r[1] == "S"}
    expected = {s: (len(cs), len(cs & simple), 100 * len(cs & simple) / len(cs)) for s, cs in active.items()}
    assert {r[0]: tuple(r[1:]) for r in companies.tax_regime_share(df["est"], df["regime"]).collect()} == expected


def test_bundles_equal_counting_all_sets(spark):
    draw = random.Random(3)
    rows = []
    for i in range(200):
        codes = draw.sample("abcdefgh", draw.randrange(6))
        rows.append((str(i), "1", "0", draw.choice([None, "", " a", "b"]), ", ".join(codes) or None))
    rows += rows[:50] + [("0", "1", "0", "g", "h,,g ")]
    sets = defaultdict(set)
    for *key, main, others in rows:
        sets[tuple(key)] |= {c.strip() for c in [main or "", *(others or "").split(",")]} - {""}
    counted = Counter(s for codes in sets.values() for k in range(2, 8) for s in combinations(sorted(codes), k))
    schema = "company_id string, branch_number string, check_digits string, activity_code string, secondary_activities string"
    df = spark.createDataFrame(rows, schema)
    for one_in in (5, 20, 200):
        found = {tuple(r[0]): r[1] for r in activity_bundles(df, one_in).collect()}
        assert found == {s: n for s, n in counted.items() if n * one_in >= len(sets)}
    assert activity_bundles(df.limit(0)).count() == 0


def test_bundles_keep_equal_combinations_once(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(bundles, "stored", lambda df, name: kept.setdefault(name, df) and stored(df, name))
    rows = [(str(i), "1", "0", "a", "b,c" if i % 2 else "c") for i in range(100)]
    df = spark.createDataFrame(rows, "company_id string, branch_number string, check_digits string, activity_code string, secondary_activities string")
    found = {tuple(r[0]): r[1] for r in activity_bundles(df).collect()}
    assert found == {("a", "b"): 50, ("a", "c"): 100, ("b", "c"): 50, ("a", "b", "c"): 50}
    assert kept["activities"].count() == 2
