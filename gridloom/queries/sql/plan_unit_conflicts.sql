SELECT component, indicator_name, unit, count(*) AS row_count, count(DISTINCT scenario_id) AS scenario_count,
       row_number() OVER (indicator ORDER BY count(*) DESC, unit NULLS LAST) = 1 AS is_usual
FROM plan_facts
GROUP BY component, indicator_name, unit
WINDOW indicator AS (PARTITION BY component, indicator_name)
QUALIFY count(*) OVER indicator > 1
