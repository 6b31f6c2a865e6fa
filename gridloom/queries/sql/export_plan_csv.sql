SELECT nullif(component, '') AS component, nullif(zone_name, '') AS zone_name,
       nullif(p.duration, '') AS duration, nullif(p.scenario, '') AS scenario, column_name, cell
FROM plan_rows p JOIN typed_cells USING (file_id, row_no)
WHERE cell IS NOT NULL AND column_name NOT IN ('Model', 'Duration', 'Scenario')
