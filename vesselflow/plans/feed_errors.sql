-- feed_errors: expected result, in DuckDB SQL over the tables as views of the same names.
SELECT frame_id, session_id, received_at, try(json_extract_string(payload, '$.error')) AS error
FROM feed_messages
WHERE coalesce(list_contains(try(json_keys(payload)), 'error'), false)
