SELECT stop_code, activity,
    count(*) AS event_count,
    median(dwell_s) AS median_dwell_s,
    quantile_cont(dwell_s, 0.9) AS p90_dwell_s
FROM (
    SELECT stop_code, dwell_s,
        CASE WHEN lift_cycles > 0 THEN 'lift'
             WHEN stop_event_key IN (
                 SELECT stop_event_key FROM fare_events WHERE fare_type_key = 11 AND fare_count > 0
             ) THEN 'bicycle'
             WHEN boards > 0 OR alights > 0 THEN 'riders'
             ELSE 'none'
        END AS activity
    FROM timed_events
    WHERE at_stop AND stop_code IS NOT NULL AND dwell_s >= 0
)
GROUP BY ALL
