SELECT window_start, event_route_short_name,
    count(*) FILTER (arrive_delta_s < -60) AS early_arrivals,
    count(*) FILTER (arrive_delta_s BETWEEN -60 AND 300) AS on_time_arrivals,
    count(*) FILTER (arrive_delta_s > 300) AS late_arrivals,
    round(1000 * on_time_arrivals / count(*)) / 10 AS pct_on_time
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, actual_arrive) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM timed_events WHERE at_stop AND arrive_delta_s IS NOT NULL
)
GROUP BY 1, 2
