-- vessel_daily_tracks: expected result, in DuckDB SQL over the tables as views of the same names.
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
timed AS (
    SELECT mmsi, try_strptime(base_date_time, '%Y-%m-%d %H:%M:%S') AS time, longitude, latitude
    FROM cast_lines
    WHERE mmsi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
          AND (sog IS NULL OR sog >= 0) AND (cog IS NULL OR cog BETWEEN 0 AND 360)
          AND regexp_full_match(base_date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
),
points AS (
    SELECT mmsi, time, longitude, latitude FROM timed WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, time ORDER BY longitude, latitude) = 1
),
steps AS (
    SELECT mmsi, CAST(time AS DATE) AS day, time, radians(longitude) AS lon, radians(latitude) AS lat,
           lag(lon) OVER track AS lon0, lag(lat) OVER track AS lat0
    FROM points
    WINDOW track AS (PARTITION BY mmsi, CAST(time AS DATE) ORDER BY time)
)
SELECT mmsi, day, count(*) AS positions, min(time) AS first_time, max(time) AS last_time,
       coalesce(sum(2 * 6371 * asin(sqrt(CASE WHEN chord > 1 THEN 1 ELSE chord END))), 0) AS distance_km
FROM (
    SELECT *, pow(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * pow(sin((lon - lon0) / 2), 2) AS chord
    FROM steps
)
GROUP BY mmsi, day
