-- dual_form_day_scan: expected result, in DuckDB SQL over the tables as views of the same names.
SELECT a.*
FROM archive_rows a
WHERE NOT (suffix(a.file_path, '.csv.zst')
           AND EXISTS (SELECT 1 FROM archive_rows p WHERE p.file_path = left(a.file_path, length(a.file_path) - 4)))
