SELECT year, service_day, route_short_name, direction, stop_code,
    sum(passenger_load) / count(*) AS mean_load,
    median(passenger_load) AS median_load,
    max(passenger_load) AS max_load,
    count(*) AS observation_count,
    1 = rank() OVER (
        PARTITION BY year, service_day, route_short_name, direction ORDER BY mean_load DESC
    ) AS is_peak_point
FROM directed_events
WHERE at_stop AND stop_code IS NOT NULL AND passenger_load IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
