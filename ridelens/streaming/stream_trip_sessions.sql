WITH spaced AS (
    SELECT *,
        lag(actual_arrive) OVER (PARTITION BY route_key, trip ORDER BY actual_arrive) AS previous
    FROM stop_events
    WHERE route_key IS NOT NULL AND trip IS NOT NULL AND actual_arrive IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (actual_arrive - INTERVAL 30 MINUTE > previous)
            OVER (PARTITION BY route_key, trip ORDER BY actual_arrive) AS pauses
    FROM spaced
)
SELECT route_key, trip,
    min(actual_arrive) AS first_arrive,
    max(actual_arrive) AS last_arrive,
    count(*) AS event_count,
    coalesce(sum(boards), 0)::BIGINT AS total_boards,
    max(passenger_load) AS max_load
FROM numbered
GROUP BY route_key, trip, pauses
