-- staging_load: reference SQL (DuckDB) over the raw tables, latest snapshot.
SELECT 'companies' AS table_name, snapshot, count(*)::BIGINT AS rows FROM company_rows GROUP BY snapshot
UNION ALL
SELECT 'establishments', snapshot, count(*)::BIGINT FROM establishment_rows GROUP BY snapshot
