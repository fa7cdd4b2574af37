"""Positional layouts of the register's archives and the staging tables they feed.

Every staging column is nullable text, matched by position: the files have no
header, and typing happens later in the model so that leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Staging table -> field names in file order.
LAYOUTS: dict[str, list[str]] = {
    "companies": [
        "company_id",
        "legal_name",
        "legal_nature",
        "officer_qualification",
        "capital",
        "size",
        "federative_entity",
    ],
    "establishments": [
        "company_id",
        "branch_number",
        "check_digits",
        "office_type",
        "trade_name",
        "status",
        "status_date",
        "status_reason",
        "foreign_city",
        "country",
        "start_date",
        "activity_code",
        "secondary_activities",
        "street_type",
        "street",
        "street_number",
        "address_extra",
        "district",
        "postal_code",
        "state",
        "municipality_code",
        "area_code_1",
        "phone_1",
        "area_code_2",
        "phone_2",
        "fax_area_code",
        "fax",
        "email",
        "special_status",
        "special_status_date",
    ],
    "partners": [
        "company_id",
        "partner_type",
        "partner_name",
        "partner_tax_id",
        "partner_qualification",
        "entry_date",
        "country",
        "representative_id",
        "representative_name",
        "representative_qualification",
        "age_band",
    ],
    "tax_regime": [
        "company_id",
        "simples_option",
        "simples_start",
        "simples_end",
        "mei_option",
        "mei_start",
        "mei_end",
    ],
    "activities": ["code", "description"],
    "status_reasons": ["code", "description"],
    "municipalities": ["code", "description"],
    "legal_natures": ["code", "description"],
    "countries": ["code", "description"],
    "qualifications": ["code", "description"],
}

STAGING_TABLES = list(LAYOUTS)
CODE_LIST_TABLES = ["status_reasons", "legal_natures", "countries", "qualifications"]

# Leading letters of an archive name -> staging table (case-sensitive).
PREFIX_TABLES: dict[str, str] = {
    "Empresas": "companies",
    "Estabelecimentos": "establishments",
    "Socios": "partners",
    "Simples": "tax_regime",
    "Cnaes": "activities",
    "Motivos": "status_reasons",
    "Municipios": "municipalities",
    "Naturezas": "legal_natures",
    "Paises": "countries",
    "Qualificacoes": "qualifications",
}

# Archive groups of one monthly release.
GROUPS: dict[str, list[str]] = {
    "refs": ["Cnaes", "Motivos", "Municipios", "Naturezas", "Paises", "Qualificacoes"],
    "empresas": [f"Empresas{i}" for i in range(10)],
    "estabelecimentos": [f"Estabelecimentos{i}" for i in range(10)],
    "socios": [f"Socios{i}" for i in range(10)],
    "simples": ["Simples"],
}

# Archives whose text is parsed by the record scanner at load time (the
# others, companies, establishments and the activity and municipality lists,
# are read by Spark's CSV reader straight into staging).
LINE_LOADED_ARCHIVES = [f"Socios{i}" for i in range(10)] + ["Simples", "Motivos", "Naturezas", "Paises", "Qualificacoes"]


def staging_schema(table: str, with_snapshot: bool = False) -> StructType:
    """All-text schema of a staging table, optionally with the ``snapshot`` partition column."""
    names = LAYOUTS[table] + (["snapshot"] if with_snapshot else [])
    return StructType([StructField(n, StringType(), True) for n in names])


def field_count(table: str) -> int:
    """Number of fields a record of ``table`` must have."""
    return len(LAYOUTS[table])
