"""The whole dashboard from a publication: every report reads published aggregates only."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmstat.operators import reports as rep
from firmstat.plans.pipeline import read_exports

# The columns that name a row of each report; its other numbers are measures.
REPORT_KEYS: dict[str, list[str]] = {
    "kpi_panel": [],
    "openings_trend": ["month"],
    "net_balance": ["month"],
    "sector_breakdown": ["label"],
    "top_activities": ["activity_name"],
    "top_capital_sectors": ["sector"],
    "active_by_state": ["state"],
    "leading_state": ["state"],
    "top_municipalities": ["municipality_name", "state"],
    "status_mix": ["state", "bucket"],
    "survival_curve": ["opening_year"],
    "half_life_cohort": [],
    "domain_share": [],
    "highlights": ["kind", "rank"],
}


def published_reports(
    spark: SparkSession, out_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years: tuple[int, int] = rep.DEFAULT_YEARS
) -> dict[str, DataFrame]:
    """All dashboard reports of the publication in ``out_dir``, under one set of filters.

    Each report applies the filters that make sense for it.  The manifest isn't
    needed.  A missing aggregate raises ``KeyError`` with its name.
    """
    a = read_exports(spark, out_dir)
    by_state = rep.active_by_state(a["status_counts"], sectors)
    survival = rep.survival_curve(a["cohort_survival"], states, sectors, years)
    # The oldest companies were published in their order, a few rows in one file.
    place = Window.orderBy("_metadata.file_name", "_metadata.row_index")
    oldest = a["oldest_active"].select("*", F.row_number().over(place).alias("rank"))
    return {
        "kpi_panel": rep.kpi_panel(a["status_counts"], a["monthly_openings"], a["cohort_survival"], states, sectors, years),
        "openings_trend": rep.openings_trend(a["monthly_openings"], states, sectors, years),
        "net_balance": rep.net_balance(a["monthly_flows"], states, sectors, years),
        "sector_breakdown": rep.sector_breakdown(a["active_by_activity"], states, sectors),
        "top_activities": rep.top_activities(a["active_by_activity"], states, sectors),
        "top_capital_sectors": rep.top_capital_sectors(a["median_capital"], sectors),
        "active_by_state": by_state,
        "leading_state": rep.leading_state(by_state),
        "top_municipalities": rep.top_municipalities(a["active_by_municipality"], states),
        "status_mix": rep.status_mix(a["status_counts"], states, sectors),
        "survival_curve": survival,
        "half_life_cohort": rep.half_life_cohort(survival),
        "domain_share": rep.domain_share(a["email_domain_ranking"]),
        "highlights": rep.highlights(oldest, a["trade_name_ranking"]),
    }


def measures(name: str, report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A report of any shape as rows of report, item, subitem, measure and value.

    ``item`` and ``subitem`` are its first and second key; every number outside
    the keys is a measure.
    """
    numbers = [c for c, kind in report.dtypes if c not in keys and kind in ("int", "bigint", "double")]
    items = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * 2
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]))
    return report.select(F.lit(name).alias("report"), items[0].alias("item"), items[1].alias("subitem"), each.alias("m")).select(
        "report", "item", "subitem", "m.*"
    )


def dashboard(
    spark: SparkSession, out_dir: str, states: Sequence[str] = (), sectors: Sequence[str] = (), years: tuple[int, int] = rep.DEFAULT_YEARS
) -> DataFrame:
    """Every number of the dashboard in one long table, from the publication in ``out_dir`` alone."""
    reports = published_reports(spark, out_dir, states, sectors, years)
    return reduce(DataFrame.unionByName, [measures(name, reports[name], keys) for name, keys in REPORT_KEYS.items()])
