SELECT route_key, trip, operating_day,
    min(scheduled_arrive) AS first_scheduled,
    max(scheduled_arrive) AS last_scheduled,
    first(stop_code ORDER BY place) AS first_stop,
    last(stop_code ORDER BY place) AS last_stop,
    count(*) AS visit_count,
    max(passenger_load) AS max_load
FROM (
    SELECT *,
        place - row_number() OVER (PARTITION BY route_key, trip, operating_day ORDER BY place)
            AS stretch
    FROM visits WHERE passenger_load >= 35
)
GROUP BY route_key, trip, operating_day, stretch
