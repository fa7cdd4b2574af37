-- csv_scan: reference SQL (DuckDB) over the raw tables, latest snapshot.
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
)
SELECT file_name, line_number, len(fields)::INTEGER AS field_count, fields FROM recs
