SELECT month_number, month_name, day_of_week, route_short_name, route_name, direction, trip,
    scheduled_start::TIME::VARCHAR AS scheduled_start_time,
    scheduled_end::TIME::VARCHAR AS scheduled_end_time,
    scheduled_min AS scheduled_runtime_min,
    trunc(avg(actual_min))::BIGINT AS avg_runtime_min,
    median(actual_min) AS median_runtime_min,
    max(actual_min) AS max_runtime_min,
    trunc(avg(actual_min - scheduled_min))::BIGINT AS avg_delta_min,
    median(actual_min - scheduled_min) AS median_delta_min,
    max(actual_min - scheduled_min) AS max_delta_min,
    count(*) AS observation_count
FROM reported_trips
WHERE plausible
GROUP BY ALL
