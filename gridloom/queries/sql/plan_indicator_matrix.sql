SELECT scenario_id, component, zone_name,
       max(val) FILTER (indicator_name = 'Installed size') AS installed_size,
       max(val) FILTER (indicator_name = 'Capital cost') AS capital_cost,
       max(val) FILTER (indicator_name = 'Operating cost') AS operating_cost,
       max(val) FILTER (indicator_name = 'Running time') AS running_time,
       count(*) FILTER (
           indicator_name NOT IN ('Installed size', 'Capital cost', 'Operating cost', 'Running time')
       ) AS other_indicators
FROM entries GROUP BY ALL
