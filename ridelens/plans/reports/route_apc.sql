SELECT month_number, month_name, day_of_week, route_short_name, route_name, direction,
    sum(boards)::BIGINT AS total_boards, max(boards) AS max_boards,
    sum(alights)::BIGINT AS total_alights, max(alights) AS max_alights,
    trunc(avg(passenger_load))::BIGINT AS avg_load,
    median(passenger_load) AS median_load,
    max(passenger_load) AS max_load,
    count(*) AS observation_count
FROM reported_events
WHERE boards IS NOT NULL AND alights IS NOT NULL AND passenger_load IS NOT NULL
GROUP BY ALL
