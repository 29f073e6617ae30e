-- archive_day_coverage: expected result, in DuckDB SQL over the tables as views of the same names.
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
),
trimmed AS (
    SELECT *, trim(mmsi, ' ' || chr(9) || chr(13) || chr(10)) AS mmsi_text
    FROM archive_rows
),
cast_lines AS (
    SELECT
        file_path,
        CASE WHEN regexp_full_match(mmsi_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CASE WHEN split_part(mmsi_text, '.', 1) IN ('', '+', '-') THEN CAST(0 AS BIGINT)
                       ELSE TRY_CAST(split_part(mmsi_text, '.', 1) AS BIGINT) END
        END AS mmsi,
        base_date_time,
        CASE WHEN regexp_full_match(longitude, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity))') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(latitude, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity))') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(sog, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity))') THEN TRY_CAST(sog AS DOUBLE) END AS sog,
        CASE WHEN regexp_full_match(cog, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity))') THEN TRY_CAST(cog AS DOUBLE) END AS cog,
        CASE WHEN regexp_full_match(heading, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)|[+-]?(?i:infinity))') THEN TRY_CAST(heading AS DOUBLE) END AS heading,
        vessel_name, imo, call_sign, vessel_type, status, length, width, draft, cargo, transceiver
    FROM trimmed
),
per_file AS (
    SELECT file_path,
           count(*) AS input_records,
           count(*) FILTER (WHERE mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND (sog IS NULL OR sog >= 0) AND (cog IS NULL OR cog BETWEEN 0 AND 360)) AS clean_records
    FROM cast_lines
    GROUP BY file_path
)
SELECT c.run_id, c.date, c.path, c.status,
       CASE WHEN c.status = 'ok' THEN coalesce(p.input_records, 0) END AS landed_lines,
       CASE WHEN c.status = 'ok' THEN coalesce(p.clean_records, 0) END AS clean_lines,
       CASE WHEN c.status = 'ok' THEN coalesce(p.input_records - p.clean_records, 0) END AS removed_lines
FROM checked c
LEFT JOIN per_file p ON p.file_path = c.path
