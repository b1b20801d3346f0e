WITH leaving AS (
    SELECT service_date, route_short_name, direction, date_trunc('minute', scheduled_start),
        min(scheduled_start) AS departure
    FROM scheduled_trips LEFT JOIN pattern_directions USING (pattern_key)
    WHERE service_date IS NOT NULL AND scheduled_start IS NOT NULL
    GROUP BY ALL
)
SELECT service_date, route_short_name, direction,
    count(*) AS departures,
    min(departure) AS first_departure,
    max(departure) AS last_departure,
    date_diff('minute', first_departure, last_departure) / nullif(departures - 1, 0)
        AS mean_gap_min,
    max(date_diff('minute', departure, next_departure)) AS max_gap_min
FROM (
    SELECT *, lead(departure) OVER one_way AS next_departure FROM leaving
    WINDOW one_way AS (PARTITION BY service_date, route_short_name, direction ORDER BY departure)
)
GROUP BY 1, 2, 3
