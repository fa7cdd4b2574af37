"""Companies across the register's files: profiles, partners, tax regime, economic groups and owners.

``co`` and ``est`` are the typed companies and establishments of one snapshot,
``partners`` and ``regime`` the partner and tax-regime records of the same
snapshot.  None of the four has unique keys; repeated records are normal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.functions.codes import ACTIVE
from firmstat.operators.aggregates import group_count
from firmstat.operators.components import connected_components
from firmstat.operators.joins import bounded_broadcasts
from firmstat.session import stored

# A partner that is itself a company; its tax id starts with the company's id.
COMPANY_PARTNER = "1"
YES = "S"


def partner_counts(partners: DataFrame) -> DataFrame:
    """Partner records per company and age band, both as exact text; NULL is an ordinary value."""
    return group_count(partners, ["company_id", "age_band"], "partners")


def _has_option(column: str) -> F.Column:
    return F.coalesce(F.bool_or(F.col(column) == F.lit(YES)), F.lit(False))


def tax_regime_share(est: DataFrame, regime: DataFrame) -> DataFrame:
    """Per state, the companies with an active head office and the share of them under the simplified regime.

    A company counts once per state; it is under the regime if any of its
    records says so.
    """
    active = est.where((F.col("status") == F.lit(ACTIVE)) & F.col("is_head_office")).select("state", "company_id").distinct()
    simplified = regime.where(F.col("simples_option") == F.lit(YES)).select("company_id", F.lit(1).alias("one")).distinct()
    counted = active.join(simplified, "company_id", "left").groupBy("state")
    counted = counted.agg(F.count(F.lit(1)).alias("companies"), F.count("one").alias("simplified"))
    return counted.select("*", (100 * F.col("simplified") / F.col("companies")).alias("share_pct"))


def company_profile(co: DataFrame, est: DataFrame, partners: DataFrame, regime: DataFrame) -> DataFrame:
    """One row per company: identity beside its establishments, partners and tax regime.

    Exactly repeated companies merge, differing rows of one company stay
    apart.  Every file is reduced to one row per company before the join, so
    no company's rows multiply.  Give the files in tables stored by company
    (:func:`firmstat.session.stored_by`), and none of this shuffles.
    """
    per_establishment = est.groupBy("company_id", "establishment_id").agg(
        F.bool_or(F.coalesce(F.col("status") == F.lit(ACTIVE), F.lit(False))).alias("active"), F.min("start_date").alias("opened")
    )
    places = per_establishment.groupBy("company_id").agg(
        F.count("establishment_id").alias("establishments"), F.count_if("active").alias("active"), F.min("opened").alias("first_opened")
    )
    owners = partners.groupBy("company_id").agg(F.count(F.lit(1)).alias("partners"))
    taxes = regime.groupBy("company_id").agg(_has_option("simples_option").alias("simples"), _has_option("mei_option").alias("mei"))
    identity = ["company_id", "legal_name", "legal_nature", "capital", "size"]
    found = co.select(identity).distinct()
    for table in (places, owners, taxes):
        found = found.join(table, "company_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("establishments", "active")]
    none = F.lit(False)
    return found.select(
        *identity,
        *counts,
        "first_opened",
        F.coalesce("partners", F.lit(0)).alias("partners"),
        F.coalesce("simples", none).alias("simples"),
        F.coalesce("mei", none).alias("mei"),
    )


def related_companies(co: DataFrame, est: DataFrame, partners: DataFrame) -> DataFrame:
    """The economic group of every company: all companies tied to it, directly or through others.

    Companies are tied by a shared contact e-mail, a shared partner (equal
    name and tax id), or one being the other's partner.  What n companies
    share costs n links, all to the smallest of them, never a link per pair.
    Returns company_id, group_id (the group's smallest company_id) and
    companies (how many it has).
    """
    known = stored(co.select("company_id").distinct(), "companies")
    email = F.lower("email")
    shared = est.where(email.contains("@")).select("company_id", F.struct(email.alias("name"), F.lit(None).cast("string").alias("tax_id")).alias("by"))
    named = partners.where("partner_name is not null and partner_tax_id is not null")
    shared = shared.unionAll(named.select("company_id", F.struct(F.col("partner_name").alias("name"), F.col("partner_tax_id").alias("tax_id")).alias("by")))
    shared = stored(shared.distinct().join(known, "company_id", "left_semi"), "shared")
    # Most are one company's own and tie nothing.
    hubs = shared.groupBy("by").agg(F.min("company_id").alias("hub"), F.max("company_id").alias("last")).where("hub != last")
    links = shared.join(hubs, "by").select(F.col("company_id").alias("a"), F.col("hub").alias("b"))
    owned = partners.where(F.col("partner_type") == F.lit(COMPANY_PARTNER))
    owned = owned.select("company_id", F.substring("partner_tax_id", 1, 8).alias("b")).join(known, "company_id", "left_semi")
    owned = owned.join(known.withColumnRenamed("company_id", "b"), "b", "left_semi").select(F.col("company_id").alias("a"), "b")
    groups = connected_components(links.unionAll(owned).distinct(), lambda table: stored(table, "links"))
    grouped = known.join(groups.withColumnRenamed("node", "company_id"), "company_id", "left")
    grouped = stored(grouped.select("company_id", F.coalesce("component", "company_id").alias("group_id")), "groups")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("companies"))
    return grouped.join(sizes, "group_id").select("company_id", "group_id", "companies")


def ultimate_owners(partners: DataFrame) -> DataFrame:
    """Who finally owns each company, through any number of partner companies, circles included.

    A partner record leads on to another company if the partner is a company
    with records of its own; every other record names an end owner, told apart
    by name and tax id (NULL equals NULL).  Returns company_id, owner_name,
    owner_tax_id and ``steps``, the fewest records from company to owner.

    Each round carries the owners found last one step up the links and keeps
    those that are new there, so a circle ends by itself.
    """
    partners = partners.where("company_id is not null")
    companies = partners.select(F.col("company_id").alias("owned")).distinct()
    child = F.when(F.col("partner_type") == F.lit(COMPANY_PARTNER), F.substring("partner_tax_id", 1, 8))
    records = partners.select("company_id", F.col("partner_name").alias("owner_name"), F.col("partner_tax_id").alias("owner_tax_id"), child.alias("child"))
    records = stored(records.distinct(), "records")
    # People lead nowhere; they stay out of the join, which would put all records without a key into one task.
    led = stored(records.where("child is not null").join(companies, F.col("child") == F.col("owned"), "left"), "led")
    links = led.where("owned is not null and owned != company_id").select("company_id", F.col("owned").alias("from")).distinct()
    links = stored(links, "links")
    owner = ["company_id", "owner_name", "owner_tax_id"]
    ends = records.where("child is null").select(*owner).unionAll(led.where("owned is null").select(*owner))
    newest = stored(ends.distinct().withColumn("steps", F.lit(1)), "owners")
    found = newest
    while not newest.isEmpty():
        reached = newest.withColumnRenamed("company_id", "from").join(links, "from").select(*owner, (F.col("steps") + 1).alias("steps")).distinct()
        known = found.select([F.col(c).alias(f"known_{c}") for c in owner])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in owner]
        newest = stored(reached.join(known, same, "left_anti"), "owners")
        found = found.unionAll(newest)
    return found


def decoded_register(
    rows: DataFrame, co: DataFrame, act: DataFrame, mun: DataFrame, lists: DataFrame
) -> DataFrame:
    """Every establishment beside its company, with codes replaced by their descriptions.

    ``rows`` are typed establishments that kept their ``status_reason`` and
    ``country`` codes; ``lists`` holds the other code lists (table_name, code,
    description).  No lookup adds or drops rows: a code listed twice takes its
    smallest description, a company listed twice its first row by name, legal
    nature, capital and size, and what isn't found is NULL.
    """
    order = ["legal_name", "legal_nature", "capital", "size"]
    first = F.min(F.struct(*[c for name in order for c in (F.isnull(name).alias(f"no_{name}"), F.col(name))]))
    owner = co.groupBy("company_id").agg(first.alias("co")).select("company_id", *[f"co.{c}" for c in order])
    described = lists.groupBy("table_name", "code").agg(F.min("description").alias("text"))
    pick = lambda table, key, name: described.where(F.col("table_name") == table).select(F.col("code").alias(key), F.col("text").alias(name))
    lookups = {
        "activity_code": act.groupBy("activity_code").agg(F.min("activity_name").alias("activity_name"), F.min("sector").alias("sector")),
        "municipality_code": mun.groupBy("municipality_code").agg(F.min("municipality_name").alias("municipality_name")),
        "reason_code": pick("status_reasons", "reason_code", "status_reason"),
        "country_code": pick("countries", "country_code", "country"),
        "nature_code": pick("legal_natures", "nature_code", "legal_nature"),
    }
    found = rows.withColumnsRenamed({"status_reason": "reason_code", "country": "country_code"})
    found = found.join(owner.withColumnRenamed("legal_nature", "nature_code"), "company_id", "left")
    for key, table in zip(lookups, bounded_broadcasts(*lookups.values())):
        found = found.join(table, key, "left")
    return found.select(
        *["establishment_id", "legal_name", "legal_nature", "capital", "size", "trade_name", "status", "status_reason", "status_date"],
        *["start_date", "activity_name", "sector", "municipality_name", "state", "country"],
    )
