SELECT p.scenario_id, p.component, p.zone_name, sum(held) AS span_hours, sum(p.val * held) AS energy_mwh,
       sum(p.val * held * price.val) AS value_eur, sum(if(price.val IS NULL, held, 0)) AS unpriced_hours
FROM (
    SELECT *, (epoch_us(lead(ts) OVER (PARTITION BY scenario_id, component, zone_name ORDER BY ts))
               - epoch_us(ts)) / 3.6e9 AS held
    FROM points WHERE parameter_name = 'Power'
) p
ASOF LEFT JOIN (SELECT * FROM points WHERE component = 'Grid' AND parameter_name = 'Price') price
    ON price.scenario_id = p.scenario_id AND price.zone_name = p.zone_name AND p.ts >= price.ts
WHERE held IS NOT NULL
GROUP BY ALL
