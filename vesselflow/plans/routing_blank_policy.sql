-- routing_blank_policy: expected result, in DuckDB SQL over the tables as views of the same names.
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL OR regexp_full_match(hex(value), '(20|09|0A|0B|0C|0D)*') THEN 'rejected' ELSE 'accepted' END AS route
FROM kafka_records
