SELECT year, service_day, route_short_name, direction,
    hour(scheduled_start)::INTEGER AS start_hour,
    avg(scheduled_min) AS mean_scheduled_min,
    avg(actual_min) AS mean_runtime_min,
    median(actual_min) AS median_runtime_min,
    quantile_cont(actual_min, 0.85) AS p85_runtime_min,
    count(*) AS observation_count
FROM revenue_trips
WHERE plausible
GROUP BY ALL
