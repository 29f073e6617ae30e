-- archive_ingestion_run: expected result, in DuckDB SQL over the tables as views of the same names.
WITH resolved AS (
    SELECT run_id, requested_at,
           coalesce(date, CAST(coalesce(year, 2024) AS VARCHAR) || '-01-01') AS day_text
    FROM archive_requests
),
dated AS (
    SELECT run_id, requested_at,
           CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day_text AS DATE) END AS date
    FROM resolved
),
checked AS (
    SELECT d.run_id, d.requested_at, d.date, CAST(year(d.date) AS INTEGER) AS year,
           CASE WHEN d.date IS NOT NULL THEN 'raw/' || CAST(year(d.date) AS VARCHAR) || '/ais-' || strftime(d.date, '%Y-%m-%d') || '.csv.zst' END AS path,
           f.length AS size_bytes,
           CASE WHEN d.date IS NULL THEN 'bad_date' WHEN f.path IS NULL THEN 'missing' WHEN f.length = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM dated d
    LEFT JOIN archive_files f
      ON f.path = 'raw/' || CAST(year(d.date) AS VARCHAR) || '/ais-' || strftime(d.date, '%Y-%m-%d') || '.csv.zst'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY requested_at, run_id) AS rk FROM checked
)
SELECT run_id, date, year, path, status, size_bytes
FROM checked
