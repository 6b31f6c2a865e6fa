SELECT duration, scenario, row_number() OVER (ORDER BY duration, scenario) AS scenario_id,
       count(*) FILTER (kind = 'timeseries') AS timeseries_rows,
       count(*) FILTER (kind = 'timeseries' AND val IS NULL) AS timeseries_nulls,
       count(*) FILTER (kind = 'timeseries' AND component = 'nan') AS unlabelled_rows,
       count(*) FILTER (kind = 'plan') AS plan_rows,
       count(*) FILTER (kind = 'plan' AND val IS NULL) AS plan_nulls
FROM folder_facts GROUP BY duration, scenario
