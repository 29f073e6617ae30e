-- zstd_archive_scan: expected result, in DuckDB SQL over the tables as views of the same names.
SELECT *
FROM archive_rows
WHERE suffix(file_path, '.csv.zst')
