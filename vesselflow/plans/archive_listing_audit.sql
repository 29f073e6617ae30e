-- archive_listing_audit: expected result, in DuckDB SQL over the tables as views of the same names.
SELECT path,
       CASE WHEN length = 0 THEN 'empty' WHEN NOT suffix(path, '.csv.zst') THEN 'bad_format' ELSE 'ok' END AS status,
       length AS size_bytes,
       CAST((length * 100 + 524288) // 1048576 AS DOUBLE) / 100 AS size_mib
FROM archive_files
