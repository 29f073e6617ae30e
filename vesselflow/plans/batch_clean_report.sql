-- batch_clean_report: expected result, in DuckDB SQL over the tables as views of the same names.
WITH selected AS (
    SELECT * FROM archive_rows WHERE starts_with(file_path, 'raw/2024/') OR starts_with(file_path, 'raw/2025/')
),
batch_input AS (
    SELECT s.* FROM selected s
    WHERE NOT (suffix(s.file_path, '.csv.zst')
               AND EXISTS (SELECT 1 FROM selected p WHERE p.file_path = left(s.file_path, length(s.file_path) - 4)))
),
trimmed AS (
    SELECT *, trim(mmsi, ' ' || chr(9) || chr(13) || chr(10)) AS mmsi_text
    FROM batch_input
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
)
SELECT count(*) AS input_records,
       count(*) FILTER (WHERE mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND (sog IS NULL OR sog >= 0) AND (cog IS NULL OR cog BETWEEN 0 AND 360)) AS clean_records,
       count(*) - count(*) FILTER (WHERE mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND (sog IS NULL OR sog >= 0) AND (cog IS NULL OR cog BETWEEN 0 AND 360)) AS removed_records
FROM cast_lines
