WITH each_minute AS (
    SELECT route_short_name, 1 AS minutes,
        unnest(range(
            date_trunc('minute', actual_start), date_trunc('minute', actual_end), INTERVAL 1 MINUTE
        )) AS moment
    FROM revenue_items JOIN routes USING (route_key) JOIN work_records USING (work_item_key)
    WHERE actual_min BETWEEN 1 AND 1440
),
boarded AS (
    SELECT route_short_name, boards, actual_arrive AS moment
    FROM stop_events JOIN routes USING (route_key)
    WHERE boards IS NOT NULL AND actual_arrive IS NOT NULL
)
SELECT route_short_name, date_trunc('hour', moment) AS hour_start,
    count(minutes) AS revenue_min,
    coalesce(sum(boards), 0)::BIGINT AS total_boards,
    60 * total_boards / nullif(revenue_min, 0) AS boards_per_hour
FROM (FROM each_minute UNION ALL BY NAME FROM boarded)
GROUP BY 1, 2
