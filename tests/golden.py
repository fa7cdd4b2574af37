"""A nine-establishment register built by hand, with edge cases on every column that matters.

All names, codes and addresses are made up for the tests.
"""

from __future__ import annotations

from firmstat.sources.layouts import LAYOUTS, staging_schema

SNAPSHOT = "2026-07-12"

ACTIVITIES = [("4711302", "Supermercados"), ("4120400", "Obras"), ("0400000", "Lacuna")]
MUNICIPALITIES = [("7107", "SAO PAULO"), ("7535", "CURITIBA"), ("9707", "EXTERIOR")]
COMPANIES = [(1, "ALFA", "1000,00"), (2, "BETA", "2001,00"), (3, "GAMA", "0,00"), (4, "DELTA", "1.000,50"), (5, "EPS", "500,00")]

# company, office type, trade name, status, status date, start date, activity, state, municipality, email
ESTABLISHMENTS = [
    (1, "1", " Padaria Sol ", "02", "20160110", "20160110", "4711302", "SP", "7107", "a@GMAIL.com"),
    (1, "2", "PADARIA SOL", "08", "20160420", "20160115", "4711302", "SP", "7107", None),
    (2, "1", "****", "02", "18910101", "18910101", "4711302", "PR", "7535", "b@x.com@y"),
    (2, "2", "padaria sol", "02", "20160305", "20160305", "4711302", "SP", "7107", "c@gmail.com"),
    (3, "1", "A B C", "02", "20250601", "20250601", "4120400", "PR", "7535", "no-at-sign"),
    (4, "1", None, "02", "0", "00000000", "0400000", "PR", "7535", "d@"),
    (5, "1", None, "08", "20200525", "20200501", "9999999", "SP", "7107", None),
    (6, "1", None, "04", "20230230", "19950701", "4120400", None, "0000", None),
    (7, "1", None, "99", None, "20990101", "4120400", "EX", "9707", None),
]


def raw_tables(spark):
    """The four raw register tables of the golden fixture."""
    activities = spark.createDataFrame(ACTIVITIES, staging_schema("activities"))
    municipalities = spark.createDataFrame(MUNICIPALITIES, staging_schema("municipalities"))
    companies = spark.createDataFrame(
        [(f"{c:08d}", name, "2062", "49", capital, "01", None, SNAPSHOT) for c, name, capital in COMPANIES],
        staging_schema("companies", with_snapshot=True),
    )
    rows = []
    branch: dict[int, int] = {}
    for c, office, trade, status, sdate, start, activity, state, mun, email in ESTABLISHMENTS:
        branch[c] = branch.get(c, 0) + 1
        values = dict.fromkeys(LAYOUTS["establishments"])
        values.update(
            company_id=f"{c:08d}", branch_number=f"{branch[c]:04d}", check_digits="00", office_type=office,
            trade_name=trade, status=status, status_date=sdate, start_date=start, activity_code=activity,
            state=state, municipality_code=mun, email=email,
        )
        rows.append(tuple(values[k] for k in LAYOUTS["establishments"]) + (SNAPSHOT,))
    establishments = spark.createDataFrame(rows, staging_schema("establishments", with_snapshot=True))
    return companies, establishments, activities, municipalities
