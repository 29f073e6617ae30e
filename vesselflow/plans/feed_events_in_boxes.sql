-- feed_events_in_boxes: expected result, in DuckDB SQL over the tables as views of the same names.
WITH feed_events AS (
    SELECT frame_id,
           CASE WHEN try(json_type(payload, '$.Message.PositionReport.UserID')) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(try(json_extract_string(payload, '$.Message.PositionReport.UserID')) AS BIGINT) END AS mmsi,
           strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S') AS base_date_time,
           CASE WHEN try(json_type(payload, '$.Message.PositionReport.Longitude')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(try(json_extract_string(payload, '$.Message.PositionReport.Longitude')) AS DOUBLE) END AS longitude,
           CASE WHEN try(json_type(payload, '$.Message.PositionReport.Latitude')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(try(json_extract_string(payload, '$.Message.PositionReport.Latitude')) AS DOUBLE) END AS latitude,
           CASE WHEN try(json_type(payload, '$.Message.PositionReport.Sog')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(try(json_extract_string(payload, '$.Message.PositionReport.Sog')) AS DOUBLE) END AS sog,
           CASE WHEN try(json_type(payload, '$.Message.PositionReport.Cog')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(try(json_extract_string(payload, '$.Message.PositionReport.Cog')) AS DOUBLE) END AS cog
    FROM feed_messages
    WHERE coalesce(try(json_type(payload)) = 'OBJECT', false) AND NOT coalesce(list_contains(try(json_keys(payload)), 'error'), false)
      AND coalesce(try(json_extract_string(payload, '$.MessageType')) = 'PositionReport', false)
),
boxes AS (
    SELECT box_id,
           least(corner1_lat, corner2_lat) AS min_lat, greatest(corner1_lat, corner2_lat) AS max_lat,
           least(corner1_lon, corner2_lon) AS min_lon, greatest(corner1_lon, corner2_lon) AS max_lon
    FROM watch_boxes
)
SELECT p.frame_id, p.mmsi, p.base_date_time, p.longitude, p.latitude, p.sog, p.cog,
       list(b.box_id ORDER BY b.box_id) AS box_ids
FROM feed_events p
JOIN boxes b ON p.latitude BETWEEN b.min_lat AND b.max_lat AND p.longitude BETWEEN b.min_lon AND b.max_lon AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)
GROUP BY p.frame_id, p.mmsi, p.base_date_time, p.longitude, p.latitude, p.sog, p.cog
