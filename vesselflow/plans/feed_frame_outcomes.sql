-- feed_frame_outcomes: expected result, in DuckDB SQL over the tables as views of the same names.
WITH outcomes AS (
    SELECT CASE WHEN NOT coalesce(try(json_type(payload)) = 'OBJECT', false) THEN 'unreadable'
                WHEN coalesce(list_contains(try(json_keys(payload)), 'error'), false) THEN 'error'
                WHEN coalesce(try(json_extract_string(payload, '$.MessageType')) = 'PositionReport', false) THEN 'event'
                ELSE 'other_type' END AS outcome
    FROM feed_messages
)
SELECT outcome, count(*) AS frames
FROM outcomes
GROUP BY outcome
