-- load_report: reference SQL (DuckDB) over the raw tables, latest snapshot.
WITH line_state AS (
    SELECT file_name, line_number, line,
           sum((length(line) - length(replace(line, '"', ''))) % 2)
               OVER (PARTITION BY file_name ORDER BY line_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS odd_upto,
           (length(line) - length(replace(line, '"', ''))) % 2 AS odd
    FROM source_lines
), line_record AS (
    SELECT *, max(CASE WHEN (odd_upto - odd) % 2 = 0 THEN line_number END)
               OVER (PARTITION BY file_name ORDER BY line_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record
    FROM line_state
), record_text AS (
    SELECT file_name, record AS line_number, string_agg(line, chr(10) ORDER BY line_number) AS text
    FROM line_record GROUP BY file_name, record
), recs AS (
    SELECT file_name, line_number::BIGINT AS line_number,
           list_transform(regexp_extract_all(';' || text, ';("(?:[^"]|"")*"|[^;]*)', 1),
                          lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
                                         WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"')
                                         ELSE x END) AS fields
    FROM record_text
),
files AS (
    SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS snapshot, regexp_extract(path, '([^/]*)$', 1) AS file_name,
           path, size_bytes::BIGINT AS size_bytes, members
    FROM landed_files
), chosen AS (
    SELECT max(snapshot) AS snapshot FROM files WHERE regexp_full_match(snapshot, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
), snap AS (
    SELECT f.* FROM files f JOIN chosen c ON f.snapshot = c.snapshot
),
checks AS (
    SELECT file_name, count(*) AS records, count(*) FILTER (WHERE len(fields) <> width) AS bad, max(width) AS width
    FROM (SELECT *, CASE CASE regexp_extract(replace(file_name, '.csv', ''), '^[A-Za-z]*', 0) WHEN 'Empresas' THEN 'companies' WHEN 'Estabelecimentos' THEN 'establishments'
                WHEN 'Socios' THEN 'partners' WHEN 'Simples' THEN 'tax_regime' WHEN 'Cnaes' THEN 'activities'
                WHEN 'Motivos' THEN 'status_reasons' WHEN 'Municipios' THEN 'municipalities'
                WHEN 'Naturezas' THEN 'legal_natures' WHEN 'Paises' THEN 'countries'
                WHEN 'Qualificacoes' THEN 'qualifications' END WHEN 'companies' THEN 7 WHEN 'establishments' THEN 30 WHEN 'partners' THEN 11
                WHEN 'tax_regime' THEN 7 ELSE 2 END AS width FROM recs)
    GROUP BY file_name
), archives AS (
    SELECT replace(file_name, '.zip', '') AS archive, members,
           CASE regexp_extract(replace(file_name, '.zip', ''), '^[A-Za-z]*', 0) WHEN 'Empresas' THEN 'companies' WHEN 'Estabelecimentos' THEN 'establishments'
                WHEN 'Socios' THEN 'partners' WHEN 'Simples' THEN 'tax_regime' WHEN 'Cnaes' THEN 'activities'
                WHEN 'Motivos' THEN 'status_reasons' WHEN 'Municipios' THEN 'municipalities'
                WHEN 'Naturezas' THEN 'legal_natures' WHEN 'Paises' THEN 'countries'
                WHEN 'Qualificacoes' THEN 'qualifications' END AS table_name
    FROM snap WHERE file_name IN ('Socios0.zip', 'Socios1.zip', 'Socios2.zip', 'Socios3.zip', 'Socios4.zip', 'Socios5.zip', 'Socios6.zip', 'Socios7.zip', 'Socios8.zip', 'Socios9.zip', 'Simples.zip', 'Motivos.zip', 'Naturezas.zip', 'Paises.zip', 'Qualificacoes.zip')
), judged AS (
    SELECT a.archive, a.table_name, c.records,
           CASE WHEN a.table_name IS NULL THEN format('unknown archive prefix ''{}''', regexp_extract(a.archive, '^[A-Za-z]*', 0))
                WHEN a.members IS NULL OR len(a.members) <> 1
                    THEN format('archive holds {} members, expected exactly one', coalesce(len(a.members), 0))
                WHEN c.bad > 0 THEN format('{} record(s) with a field count other than {}', c.bad, c.width)
           END AS error
    FROM archives a LEFT JOIN checks c ON a.archive || '.csv' = c.file_name
), report AS (
    SELECT archive, table_name, CASE WHEN error IS NULL THEN 'loaded' ELSE 'failed' END AS outcome,
           CASE WHEN error IS NULL THEN coalesce(records, 0) END::BIGINT AS rows, error
    FROM judged
)
SELECT archive, table_name, outcome, rows, error FROM report
