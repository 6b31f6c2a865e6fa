SELECT kind, date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (NOT fits) AS over_limit_rows, count(raw_val) - count(val) AS non_numeric_rows
FROM staged_rows LEFT JOIN load_batches USING (batch_id)
GROUP BY ALL
