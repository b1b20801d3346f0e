SELECT route_key, trip, operating_day,
    sum(boards)::BIGINT AS apc_boards,
    count(*) AS event_count,
    min(scheduled_arrive) AS first_scheduled
FROM timed_events
LEFT JOIN (SELECT DISTINCT stop_event_key, true AS has_fare FROM fare_events) USING (stop_event_key)
WHERE route_key IS NOT NULL AND trip IS NOT NULL AND operating_day IS NOT NULL
GROUP BY ALL
HAVING apc_boards >= 10 AND count(has_fare) = 0
