-- processed_schema_listing: expected result, in DuckDB SQL over the tables as views of the same names.
WITH columns(position, column_name) AS (
    SELECT row_number() OVER () AS position, column_name
    FROM (DESCRIBE SELECT * FROM archive_rows)
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN column_name = 'mmsi' THEN 'bigint'
            WHEN column_name IN ('longitude', 'latitude', 'sog', 'cog', 'heading') THEN 'double'
            ELSE 'string' END AS data_type
FROM columns
