SELECT table_name, name AS column_name, row_count, row_count - value AS null_count
FROM (
    UNPIVOT (
        SELECT 'stop_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM stop_events
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'fare_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM fare_events
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'work_items' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM work_items
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'completed_work' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM completed_work
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'blocks' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM blocks
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'calendar' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM calendar
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'routes' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM routes
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'patterns' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM patterns
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'directions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM directions
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'pattern_points' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM pattern_points
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'fare_types' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM fare_types
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (
        SELECT 'work_item_types' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM work_item_types
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
)
