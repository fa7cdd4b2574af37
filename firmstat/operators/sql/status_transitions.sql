-- status_transitions: reference SQL (DuckDB): status changes between the latest snapshot and the one before it.
WITH snaps AS (
    SELECT max(snapshot) AS cur,
           (SELECT max(snapshot) FROM establishment_rows
             WHERE snapshot < (SELECT max(snapshot) FROM establishment_rows)) AS prev
    FROM establishment_rows
), typed AS (
    SELECT snapshot,
           company_id || branch_number || check_digits AS establishment_id,
           CASE status
               WHEN '01' THEN 'Nula' WHEN '02' THEN 'Ativa' WHEN '03' THEN 'Suspensa'
               WHEN '04' THEN 'Inapta' WHEN '08' THEN 'Baixada' ELSE status END AS status
    FROM establishment_rows
), cur AS (
    SELECT establishment_id, max(status) AS current_status FROM typed
    WHERE snapshot = (SELECT cur FROM snaps) AND establishment_id IS NOT NULL GROUP BY establishment_id
), prev AS (
    SELECT establishment_id, max(status) AS previous_status FROM typed
    WHERE snapshot = (SELECT prev FROM snaps) AND establishment_id IS NOT NULL GROUP BY establishment_id
)
SELECT CASE WHEN p.establishment_id IS NULL THEN 'opened'
            WHEN c.establishment_id IS NULL THEN 'gone'
            WHEN p.previous_status IS NOT DISTINCT FROM c.current_status THEN 'same'
            ELSE 'changed' END AS change,
       p.previous_status, c.current_status, count(*)::BIGINT AS establishments
FROM cur c FULL JOIN prev p ON c.establishment_id = p.establishment_id
GROUP BY ALL
