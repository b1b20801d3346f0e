SELECT year, service_day, event_route_short_name, hour(scheduled_depart)::INTEGER AS depart_hour,
    count(*) FILTER (depart_delta_s < -60) AS early_departures,
    count(*) FILTER (depart_delta_s BETWEEN -60 AND 300) AS on_time_departures,
    count(*) FILTER (depart_delta_s > 300) AS late_departures,
    round(1000 * on_time_departures / count(*)) / 10 AS pct_on_time,
    round(
        1000 * sum(if(depart_delta_s BETWEEN -60 AND 300, greatest(boards, 0), 0))
        / nullif(sum(greatest(boards, 0)), 0)
    ) / 10 AS pct_riders_on_time
FROM timed_events JOIN days USING (date_key) JOIN pattern_points USING (pattern_point_key)
WHERE at_stop AND is_time_point = 1 AND depart_delta_s IS NOT NULL
GROUP BY 1, 2, 3, 4
