SELECT *, cost_eur / nullif(max(if(grain = 'total', cost_eur, NULL)) OVER (PARTITION BY scenario_id), 0)
    AS cost_share
FROM (
    SELECT scenario_id, grain, member_name, count(*) AS entry_count,
           sum(if(unit = 'kEUR', 1000 * val, val)) AS cost_eur
    FROM (
        SELECT *, unnest(['component', 'zone', 'total']) AS grain,
               unnest([component, zone_name, NULL]) AS member_name
        FROM entries
        WHERE indicator_name IN ('Capital cost', 'Operating cost') AND unit IN ('EUR', 'kEUR')
          AND isfinite(val)
    )
    GROUP BY ALL
)
