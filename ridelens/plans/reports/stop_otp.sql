SELECT month_number, month_name, day_of_week, route_short_name, direction, trip,
    stop_code, stop_name, is_time_point,
    scheduled_arrive::TIME::VARCHAR AS scheduled_arrive_time,
    scheduled_depart::TIME::VARCHAR AS scheduled_depart_time,
    trunc(avg(arrive_delta_s))::BIGINT AS avg_arrive_delta_s,
    max(arrive_delta_s) AS max_arrive_delta_s,
    trunc(avg(depart_delta_s))::BIGINT AS avg_depart_delta_s,
    max(depart_delta_s) AS max_depart_delta_s,
    count(*) AS observation_count
FROM adherence_events JOIN pattern_points USING (pattern_point_key)
GROUP BY ALL
