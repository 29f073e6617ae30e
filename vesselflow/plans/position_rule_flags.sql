-- position_rule_flags: expected result, in DuckDB SQL over the tables as views of the same names.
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
flags AS (
    SELECT file_path, mmsi, latitude, longitude, sog, cog,
           (mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) AS has_required,
           (latitude IS NULL OR latitude BETWEEN -90 AND 90) AS valid_latitude,
           (longitude IS NULL OR longitude BETWEEN -180 AND 180) AS valid_longitude,
           (sog IS NULL OR sog >= 0) AS valid_speed,
           (cog IS NULL OR cog BETWEEN 0 AND 360) AS valid_course
    FROM cast_lines
)
SELECT *, (has_required AND valid_latitude AND valid_longitude AND valid_speed AND valid_course) AS keep
FROM flags
