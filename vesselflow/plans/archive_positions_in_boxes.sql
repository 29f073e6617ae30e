-- archive_positions_in_boxes: expected result, in DuckDB SQL over the tables as views of the same names.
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
clean AS (
    SELECT row_number() OVER () AS line_id, file_path, mmsi, base_date_time, latitude, longitude, sog, cog
    FROM cast_lines
    WHERE mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND (sog IS NULL OR sog >= 0) AND (cog IS NULL OR cog BETWEEN 0 AND 360)
),
boxes AS (
    SELECT box_id,
           least(corner1_lat, corner2_lat) AS min_lat, greatest(corner1_lat, corner2_lat) AS max_lat,
           least(corner1_lon, corner2_lon) AS min_lon, greatest(corner1_lon, corner2_lon) AS max_lon
    FROM watch_boxes
)
SELECT p.file_path, p.mmsi, p.base_date_time, p.latitude, p.longitude, p.sog, p.cog,
       list(b.box_id ORDER BY b.box_id) AS box_ids
FROM clean p
JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_lon AND b.max_lon AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)
GROUP BY p.line_id, p.file_path, p.mmsi, p.base_date_time, p.latitude, p.longitude, p.sog, p.cog
