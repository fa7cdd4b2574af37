"""Joins of the register model.

Dimensions (activity and municipality code lists) are small lookups, so they
are broadcast; but only after their row count has been checked, so a
dimension that unexpectedly grows falls back to a shuffled join instead of
overwhelming executors.  The check runs once per dimension, when the model is
built (:func:`firmstat.plans.pipeline.build_model`); its broadcast hint stays
on every projection of the dimension, so each join below picks it up.  A
dimension that was not checked is joined as the planner sees fit (its own
size-based broadcast threshold).  The only large-to-large join,
establishments to companies, is left to the planner (sort-merge, or
skew-split under adaptive execution).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task.  The register's
# code lists hold a few thousand rows; a million narrow rows is still a few MB.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it shuffled.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the input is unexpectedly large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcasts(*dfs: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several inputs, checking all their sizes in one job."""
    if not dfs:
        return []
    probes = [
        df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, df in enumerate(dfs)
    ]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionByName(probe)
    sizes = {r["i"]: r["n"] for r in union.collect()}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(dfs)]


def join_dim_left(fact: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join a dimension: unmatched facts keep NULL attributes; repeated keys multiply rows."""
    return fact.join(dim, key, "left")


def join_dim_inner(fact: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner join a dimension: facts without a matching dimension row drop out."""
    return fact.join(dim, key, "inner")


def join_companies(est: DataFrame, co: DataFrame, company_columns: Sequence[str]) -> DataFrame:
    """Attach company columns to establishments; establishments without a company drop.

    Both sides are large, so neither is broadcast on purpose: the planner
    shuffles both on ``company_id`` (adaptive execution splits a skewed key),
    unless runtime statistics show one side is small.
    """
    return est.join(co.select("company_id", *company_columns), "company_id", "inner")


def join_anti(fact: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Facts with no dimension row for their key (NULL keys never match)."""
    return fact.join(dim, key, "left_anti")
