"""Row filters shared by the aggregates and the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Three consecutive letters from A-Z, a-z or U+00C0..U+00FF: rejects masked ('****') and spaced ('A B C') names.
REAL_NAME_PATTERN = "[A-Za-zÀ-ÿ]{3}"


def filter_dimensions(df: DataFrame, states: Sequence[str] = (), sectors: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose state and sector are selected; an empty selection (or a missing column) is a no-op."""
    cols = set(df.columns)
    if states and "state" in cols:
        df = df.where(F.col("state").isin(list(states)))
    if sectors and "sector" in cols:
        df = df.where(F.col("sector").isin(list(sectors)))
    return df


def filter_period(df: DataFrame, column: str, years: tuple[int, int], cap: int | None = None) -> DataFrame:
    """Keep rows whose year lies in ``years`` (inclusive), optionally also at most ``cap``.

    A date column is tested on its calendar year, an integer column as is.
    """
    first, last = years
    if cap is not None:
        last = min(last, cap)
    dtype = dict(df.dtypes)[column]
    year: Column = F.year(column) if dtype in ("date", "timestamp", "timestamp_ntz") else F.col(column)
    return df.where(year.between(F.lit(first), F.lit(last)))


def filter_status(df: DataFrame, status: str, head_office: bool = False, positive_capital: bool = False) -> DataFrame:
    """Status equality, optionally head offices only and capital above zero; NULL never passes."""
    cond = F.col("status") == F.lit(status)
    if head_office:
        cond = cond & F.col("is_head_office")
    if positive_capital:
        cond = cond & (F.col("capital") > 0)
    return df.where(cond)


def filter_date_window(
    df: DataFrame, column: str, start: dt.date | str, as_of: dt.date | str | None = None, strict_lower: bool = False
) -> DataFrame:
    """Dates from ``start`` to ``as_of`` inclusive (today when ``as_of`` is None); NULL never passes.

    With ``strict_lower`` only the lower bound applies, and it is exclusive.
    """
    c = F.col(column)
    lo = _date(start)
    if strict_lower:
        return df.where(c > lo)
    hi = F.current_date() if as_of is None else _date(as_of)
    return df.where(c.between(lo, hi))


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def is_real_name(column: str) -> Column:
    """Whether a name has at least 3 characters and three consecutive letters (A-Z, a-z, U+00C0..U+00FF)."""
    c = F.col(column)
    return c.isNotNull() & (F.length(F.trim(c)) >= 3) & c.rlike(REAL_NAME_PATTERN)


def filter_real_names(df: DataFrame, column: str) -> DataFrame:
    """Rows whose name :func:`is_real_name`."""
    return df.where(is_real_name(column))


def filter_has_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Addresses containing '@'; no other validation."""
    return df.where(F.col(column).contains("@"))
