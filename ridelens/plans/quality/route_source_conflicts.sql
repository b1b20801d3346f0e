WITH seen AS (
    FROM stop_events
    LEFT JOIN routes USING (route_key) LEFT JOIN pattern_directions USING (pattern_key)
),
planned AS (
    FROM work_items
    LEFT JOIN routes USING (route_key) LEFT JOIN pattern_directions USING (pattern_key)
),
driven AS (
    FROM completed_work
    LEFT JOIN routes USING (route_key) LEFT JOIN pattern_directions USING (pattern_key)
),
compared (comparison, first_name, second_name) AS (
    SELECT 'event_route', route_short_name, event_route_short_name FROM seen
    UNION ALL
    SELECT 'event_direction', seen.direction, directions.direction
    FROM seen LEFT JOIN directions ON direction_key = event_direction_key
    UNION ALL
    SELECT 'work_route', planned.route_short_name, driven.route_short_name
    FROM planned JOIN driven USING (work_item_key)
    UNION ALL
    SELECT 'work_direction', planned.direction, driven.direction
    FROM planned JOIN driven USING (work_item_key)
    UNION ALL
    SELECT 'fare_route', seen.route_short_name, driven.route_short_name
    FROM fare_events JOIN seen USING (stop_event_key) JOIN driven USING (completed_key)
)
SELECT *, count(*) AS row_count
FROM compared
WHERE first_name IS DISTINCT FROM second_name
GROUP BY ALL
