-- archive_day_audit: expected result, in DuckDB SQL over the tables as views of the same names.
WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)
),
manifest AS (
    SELECT date, CAST(year(date) AS INTEGER) AS year, 'ais-' || strftime(date, '%Y-%m-%d') || '.csv.zst' AS file_name
    FROM days
)
SELECT m.date, m.year, m.file_name, 'raw/' || CAST(m.year AS VARCHAR) || '/' || m.file_name AS path,
       CASE WHEN f.path IS NULL THEN 'missing' WHEN f.length = 0 THEN 'empty' ELSE 'ok' END AS status,
       f.length AS size_bytes,
       CAST((f.length * 100 + 524288) // 1048576 AS DOUBLE) / 100 AS size_mib
FROM manifest m
LEFT JOIN archive_files f ON f.path = 'raw/' || CAST(m.year AS VARCHAR) || '/' || m.file_name
