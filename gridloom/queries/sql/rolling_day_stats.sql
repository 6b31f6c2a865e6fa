SELECT scenario_id, component, zone_name, parameter_name, ts, val,
       count(*) OVER last_day AS window_points, avg(val) OVER last_day AS mean_24h,
       max(val) OVER last_day AS max_24h,
       (val - lag(val) OVER series) / ((epoch_us(ts) - epoch_us(lag(ts) OVER series)) / 3.6e9) AS ramp_per_hour
FROM points
WINDOW series AS (PARTITION BY scenario_id, component, zone_name, parameter_name ORDER BY epoch_us(ts)),
       last_day AS (PARTITION BY scenario_id, component, zone_name, parameter_name ORDER BY epoch_us(ts)
                    RANGE 86399999999 PRECEDING)
