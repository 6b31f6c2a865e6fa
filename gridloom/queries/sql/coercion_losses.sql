SELECT kind, raw_val, count(*) AS row_count, count(DISTINCT (duration, scenario)) AS run_keys,
       min(received_at) AS first_received
FROM staged_rows WHERE raw_val IS NOT NULL AND val IS NULL
GROUP BY ALL
