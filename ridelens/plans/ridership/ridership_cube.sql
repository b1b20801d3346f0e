SELECT grouping(year, service_day, route_short_name, direction)::INTEGER AS rolled_up,
    year, service_day, route_short_name, direction,
    sum(boards)::BIGINT AS total_boards,
    sum(alights)::BIGINT AS total_alights,
    count(DISTINCT service_date) AS observed_days,
    median(passenger_load) AS median_load
FROM directed_events
WHERE boards IS NOT NULL AND alights IS NOT NULL AND passenger_load IS NOT NULL
GROUP BY CUBE (year, service_day, route_short_name, direction)
HAVING count(*) > 0
