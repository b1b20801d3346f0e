WITH counted AS (
    SELECT route_short_name, service_date, sum(boards)::BIGINT AS boards
    FROM routed_events
    WHERE boards IS NOT NULL AND service_date IS NOT NULL AND route_short_name IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT route_short_name,
        unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE
            AS service_date
    FROM counted GROUP BY route_short_name
)
SELECT route_short_name, service_date,
    boards IS NOT NULL AS observed,
    coalesce(boards, 0) AS daily_boards,
    (sum(daily_boards) OVER (dates ROWS 6 PRECEDING))::BIGINT AS boards_7d,
    (sum(daily_boards) OVER (dates ROWS 27 PRECEDING))::BIGINT AS boards_28d,
    avg(boards) OVER (dates ROWS 27 PRECEDING) AS mean_per_observed_day_28d
FROM series LEFT JOIN counted USING (route_short_name, service_date)
WINDOW dates AS (PARTITION BY route_short_name ORDER BY service_date)
