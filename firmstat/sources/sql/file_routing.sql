-- file_routing: reference SQL (DuckDB) over the raw tables, latest snapshot.
WITH files AS (
    SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS snapshot, regexp_extract(path, '([^/]*)$', 1) AS file_name,
           path, size_bytes::BIGINT AS size_bytes, members
    FROM landed_files
), chosen AS (
    SELECT max(snapshot) AS snapshot FROM files WHERE regexp_full_match(snapshot, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
), snap AS (
    SELECT f.* FROM files f JOIN chosen c ON f.snapshot = c.snapshot
)
SELECT path, prefix, table_name, table_name IS NOT NULL AS known FROM (
    SELECT path, prefix,
           CASE prefix WHEN 'Empresas' THEN 'companies' WHEN 'Estabelecimentos' THEN 'establishments'
                WHEN 'Socios' THEN 'partners' WHEN 'Simples' THEN 'tax_regime' WHEN 'Cnaes' THEN 'activities'
                WHEN 'Motivos' THEN 'status_reasons' WHEN 'Municipios' THEN 'municipalities'
                WHEN 'Naturezas' THEN 'legal_natures' WHEN 'Paises' THEN 'countries'
                WHEN 'Qualificacoes' THEN 'qualifications' END AS table_name
    FROM (SELECT path, regexp_extract(left(file_name, length(file_name) - 4), '^[A-Za-z]*', 0) AS prefix
          FROM snap WHERE file_name LIKE '%.zip'))
