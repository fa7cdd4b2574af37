-- shard_select: reference SQL (DuckDB) over the raw tables, latest snapshot.
WITH files AS (
    SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS snapshot, regexp_extract(path, '([^/]*)$', 1) AS file_name,
           path, size_bytes::BIGINT AS size_bytes, members
    FROM landed_files
), chosen AS (
    SELECT max(snapshot) AS snapshot FROM files WHERE regexp_full_match(snapshot, '20[0-9]{2}-[0-9]{2}-[0-9]{2}')
), snap AS (
    SELECT f.* FROM files f JOIN chosen c ON f.snapshot = c.snapshot
)
SELECT replace(file_name, '.zip', '') AS archive, path, members FROM snap
WHERE file_name IN ('Cnaes.zip', 'Motivos.zip', 'Municipios.zip', 'Naturezas.zip', 'Paises.zip', 'Qualificacoes.zip')
