SELECT month_number, month_name, day_of_week, route_short_name, route_name, direction, trip,
    stop_code, stop_name,
    sum(boards)::BIGINT AS total_boards,
    trunc(avg(boards))::BIGINT AS avg_boards,
    max(boards) AS max_boards,
    sum(alights)::BIGINT AS total_alights,
    trunc(avg(alights))::BIGINT AS avg_alights,
    max(alights) AS max_alights,
    count(*) AS observation_count
FROM reported_events
WHERE boards IS NOT NULL AND alights IS NOT NULL
GROUP BY ALL
