"""The typed register model: two dimensions, companies and establishments.

Each function is a pure projection of a raw text table; all four keep every
input row, repeats included.  Snapshot selection happens here so that the
chosen snapshot reaches the Parquet scan as a pushed-down (or partition)
filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmstat.functions.codes import (
    SECTOR_FALLBACK,
    SECTOR_RANGES,
    SIZE_BLANK,
    SIZE_LABELS,
    STATUS_LABELS,
)
from firmstat.functions.columns import (
    blank_to_null,
    classify_range,
    compose_id,
    decode_code,
    parse_compact_date,
    parse_decimal_comma,
)


def latest_snapshot(raw: DataFrame, column: str = "snapshot") -> str | None:
    """The greatest snapshot label present in a raw table (one small aggregate)."""
    return raw.agg(F.max(column)).first()[0]


def for_snapshot(raw: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Rows of one snapshot: the requested one, else the latest present."""
    chosen = snapshot if snapshot is not None else latest_snapshot(raw)
    return raw.where(F.col("snapshot") == F.lit(chosen))


def dim_activity(raw_activities: DataFrame) -> DataFrame:
    """Activity dimension: code, description, two-character division and economic sector."""
    division = F.substring(F.col("code"), 1, 2)
    return raw_activities.select(
        F.col("code").alias("activity_code"),
        F.col("description").alias("activity_name"),
        division.alias("division"),
        classify_range(division, SECTOR_RANGES, SECTOR_FALLBACK).alias("sector"),
    )


def dim_municipality(raw_municipalities: DataFrame) -> DataFrame:
    """Municipality dimension: code and name, unchanged."""
    return raw_municipalities.select(
        F.col("code").alias("municipality_code"),
        F.col("description").alias("municipality_name"),
    )


def clean_companies(raw_companies: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Typed companies of one snapshot: trimmed legal name, numeric capital, decoded size."""
    rows = for_snapshot(raw_companies, snapshot)
    return rows.select(
        F.col("company_id"),
        blank_to_null("legal_name").alias("legal_name"),
        F.col("legal_nature"),
        parse_decimal_comma("capital").alias("capital"),
        decode_code("size", SIZE_LABELS, blank=SIZE_BLANK).alias("size"),
    )


def typed_establishments(rows: DataFrame, *extra: str) -> DataFrame:
    """Typed establishments from 13 of the 30 raw fields, plus ``extra`` columns as they are."""
    return rows.select(
        compose_id("company_id", "branch_number", "check_digits").alias("establishment_id"),
        F.col("company_id"),
        (F.col("office_type") == F.lit("1")).alias("is_head_office"),
        blank_to_null("trade_name").alias("trade_name"),
        decode_code("status", STATUS_LABELS).alias("status"),
        parse_compact_date("status_date").alias("status_date"),
        parse_compact_date("start_date").alias("start_date"),
        F.col("activity_code"),
        blank_to_null("state", trim=False).alias("state"),
        F.col("municipality_code"),
        blank_to_null("email").alias("email"),
        blank_to_null("postal_code", trim=False).alias("postal_code"),
        *extra,
    )


def clean_establishments(raw_establishments: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Typed establishment fact of one snapshot."""
    return typed_establishments(for_snapshot(raw_establishments, snapshot))
