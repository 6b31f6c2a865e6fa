SELECT e.scenario_id, e.component, e.zone_name, e.indicator_name, e.val, e.unit, b.val AS base_val,
       CASE WHEN b.plan_id IS NULL THEN 'no_baseline'
            WHEN e.unit IS DISTINCT FROM b.unit THEN 'unit_differs'
            WHEN isfinite(e.val) AND isfinite(b.val) THEN 'compared' ELSE 'no_value' END AS status,
       CASE WHEN status = 'compared' THEN e.val - b.val END AS delta,
       CASE WHEN status = 'compared' THEN e.val / nullif(b.val, 0) END AS ratio
FROM entries e
LEFT JOIN (SELECT * FROM entries WHERE scenario_id = (SELECT baseline_id FROM baseline)) b
       ON b.component IS NOT DISTINCT FROM e.component AND b.zone_name IS NOT DISTINCT FROM e.zone_name
      AND b.indicator_name = e.indicator_name
WHERE e.scenario_id IS DISTINCT FROM (SELECT baseline_id FROM baseline)
