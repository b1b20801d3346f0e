SELECT date_key, route_key,
    count(*) AS event_count,
    coalesce(sum(boards), 0)::BIGINT AS total_boards,
    coalesce(sum(alights), 0)::BIGINT AS total_alights
FROM (SELECT DISTINCT * EXCLUDE (stop_event_key) FROM stop_events)
GROUP BY ALL
