-- multi_year_scan: expected result, in DuckDB SQL over the tables as views of the same names.
SELECT *
FROM archive_rows
WHERE starts_with(file_path, 'raw/2024/') OR starts_with(file_path, 'raw/2025/')
