SELECT duration, scenario, batch_id, component, zone_name, measure_name AS indicator_name,
       val, unit, alias_name
FROM staged_rows JOIN load_batches USING (batch_id)
WHERE kind = 'plan' AND fits
QUALIFY rank() OVER (PARTITION BY duration, scenario ORDER BY sent_at DESC, batch_id DESC) = 1
