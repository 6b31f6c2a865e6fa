-- One row with the baseline's id, which is null if there is no baseline.
SELECT min(scenario_id) AS baseline_id FROM scenarios WHERE duration = '1y' AND scenario = 'base'
