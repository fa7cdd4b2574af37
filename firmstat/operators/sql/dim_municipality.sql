-- dim_municipality: reference SQL (DuckDB) over the raw tables, latest snapshot.
WITH mun AS (
    SELECT code AS municipality_code, description AS municipality_name FROM municipality_codes
)
SELECT municipality_code, municipality_name FROM mun
