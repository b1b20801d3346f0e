WITH uses AS (
    SELECT year, route_short_name AS route, stop_code AS code,
        coalesce(bicycles, 0) AS bicycles, coalesce(lift_cycles, 0) AS lifts,
        unnest(['route_stop', 'route', 'stop', 'year']) AS summary_level
    FROM routed_events
    LEFT JOIN (
        SELECT stop_event_key, sum(fare_count) AS bicycles
        FROM typed_fares WHERE fare_category = 'bicycle' GROUP BY ALL
    ) USING (stop_event_key)
)
SELECT summary_level, year,
    if(summary_level LIKE 'route%', route, NULL) AS route_short_name,
    if(summary_level LIKE '%stop', code, NULL) AS stop_code,
    sum(bicycles)::BIGINT AS bike_count,
    sum(lifts)::BIGINT AS wheelchair_count,
    sum(bicycles + lifts)::BIGINT AS total_count
FROM uses
GROUP BY ALL
HAVING total_count > 0
