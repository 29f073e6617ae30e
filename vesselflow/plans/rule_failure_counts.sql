-- rule_failure_counts: expected result, in DuckDB SQL over the tables as views of the same names.
WITH trimmed AS (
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
counts AS (
    SELECT count(*) AS input,
           count(*) FILTER (WHERE mmsi IS NULL OR latitude IS NULL OR longitude IS NULL) AS missing_required,
           count(*) FILTER (WHERE latitude IS NOT NULL AND NOT (latitude BETWEEN -90 AND 90)) AS latitude_range,
           count(*) FILTER (WHERE longitude IS NOT NULL AND NOT (longitude BETWEEN -180 AND 180)) AS longitude_range,
           count(*) FILTER (WHERE sog < 0) AS negative_speed,
           count(*) FILTER (WHERE cog IS NOT NULL AND NOT (cog BETWEEN 0 AND 360)) AS course_range,
           count(*) FILTER (WHERE mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND (sog IS NULL OR sog >= 0) AND (cog IS NULL OR cog BETWEEN 0 AND 360)) AS clean
    FROM cast_lines
)
SELECT 'input' AS rule, input AS lines FROM counts
UNION ALL SELECT 'missing_required', missing_required FROM counts
UNION ALL SELECT 'latitude_range', latitude_range FROM counts
UNION ALL SELECT 'longitude_range', longitude_range FROM counts
UNION ALL SELECT 'negative_speed', negative_speed FROM counts
UNION ALL SELECT 'course_range', course_range FROM counts
UNION ALL SELECT 'clean', clean FROM counts
UNION ALL SELECT 'removed', input - clean FROM counts
