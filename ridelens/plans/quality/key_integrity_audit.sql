WITH links (table_name, column_name, row_count, filled, orphans) AS (
    SELECT 'stop_events', 'date_key', count(*), count(date_key),
        list(date_key) FILTER (date_key NOT IN (SELECT date_key FROM calendar))
    FROM stop_events
    UNION ALL
    SELECT 'stop_events', 'route_key', count(*), count(route_key),
        list(route_key) FILTER (route_key NOT IN (SELECT route_key FROM routes))
    FROM stop_events
    UNION ALL
    SELECT 'stop_events', 'pattern_key', count(*), count(pattern_key),
        list(pattern_key) FILTER (pattern_key NOT IN (SELECT pattern_key FROM patterns))
    FROM stop_events
    UNION ALL
    SELECT 'stop_events', 'event_direction_key', count(*), count(event_direction_key),
        list(event_direction_key)
            FILTER (event_direction_key NOT IN (SELECT direction_key FROM directions))
    FROM stop_events
    UNION ALL
    SELECT 'stop_events', 'pattern_point_key', count(*), count(pattern_point_key),
        list(pattern_point_key)
            FILTER (pattern_point_key NOT IN (SELECT pattern_point_key FROM pattern_points))
    FROM stop_events
    UNION ALL
    SELECT 'fare_events', 'stop_event_key', count(*), count(stop_event_key),
        list(stop_event_key) FILTER (stop_event_key NOT IN (SELECT stop_event_key FROM stop_events))
    FROM fare_events
    UNION ALL
    SELECT 'fare_events', 'completed_key', count(*), count(completed_key),
        list(completed_key) FILTER (completed_key NOT IN (SELECT completed_key FROM completed_work))
    FROM fare_events
    UNION ALL
    SELECT 'fare_events', 'date_key', count(*), count(date_key),
        list(date_key) FILTER (date_key NOT IN (SELECT date_key FROM calendar))
    FROM fare_events
    UNION ALL
    SELECT 'fare_events', 'fare_type_key', count(*), count(fare_type_key),
        list(fare_type_key) FILTER (fare_type_key NOT IN (SELECT fare_type_key FROM fare_types))
    FROM fare_events
    UNION ALL
    SELECT 'work_items', 'date_key', count(*), count(date_key),
        list(date_key) FILTER (date_key NOT IN (SELECT date_key FROM calendar))
    FROM work_items
    UNION ALL
    SELECT 'work_items', 'route_key', count(*), count(route_key),
        list(route_key) FILTER (route_key NOT IN (SELECT route_key FROM routes))
    FROM work_items
    UNION ALL
    SELECT 'work_items', 'pattern_key', count(*), count(pattern_key),
        list(pattern_key) FILTER (pattern_key NOT IN (SELECT pattern_key FROM patterns))
    FROM work_items
    UNION ALL
    SELECT 'work_items', 'block_key', count(*), count(block_key),
        list(block_key) FILTER (block_key NOT IN (SELECT block_key FROM blocks))
    FROM work_items
    UNION ALL
    SELECT 'work_items', 'item_type_key', count(*), count(item_type_key),
        list(item_type_key)
            FILTER (item_type_key NOT IN (SELECT item_type_key FROM work_item_types))
    FROM work_items
    UNION ALL
    SELECT 'completed_work', 'work_item_key', count(*), count(work_item_key),
        list(work_item_key) FILTER (work_item_key NOT IN (SELECT work_item_key FROM work_items))
    FROM completed_work
    UNION ALL
    SELECT 'completed_work', 'route_key', count(*), count(route_key),
        list(route_key) FILTER (route_key NOT IN (SELECT route_key FROM routes))
    FROM completed_work
    UNION ALL
    SELECT 'completed_work', 'pattern_key', count(*), count(pattern_key),
        list(pattern_key) FILTER (pattern_key NOT IN (SELECT pattern_key FROM patterns))
    FROM completed_work
    UNION ALL
    SELECT 'patterns', 'direction_key', count(*), count(direction_key),
        list(direction_key) FILTER (direction_key NOT IN (SELECT direction_key FROM directions))
    FROM patterns
)
SELECT table_name, column_name, row_count,
    row_count - filled AS null_rows,
    coalesce(list_count(orphans), 0) AS orphan_rows,
    coalesce(list_unique(orphans), 0)::BIGINT AS orphan_keys
FROM links
