SELECT *,
    round(1000 * event_count / sum(event_count) OVER (PARTITION BY event_route_short_name)) / 10
        AS pct_of_route
FROM (
    SELECT event_route_short_name,
        CASE WHEN service_date IS NULL THEN 'no_date'
             WHEN NOT in_report_year THEN 'out_of_range'
             WHEN route_short_name IS NULL THEN 'unlisted_route'
             WHEN direction_key IS NULL THEN 'no_direction'
             WHEN NOT at_stop THEN 'not_at_stop'
             WHEN scheduled_arrive IS NULL OR scheduled_depart IS NULL THEN 'no_schedule'
             WHEN dwell_s IS NULL THEN 'no_actual'
             ELSE 'used'
        END AS outcome,
        count(*) AS event_count
    FROM timed_events
    LEFT JOIN days USING (date_key)
    LEFT JOIN listed_routes ON route_short_name = event_route_short_name
    LEFT JOIN directions ON direction_key = event_direction_key
    GROUP BY ALL
)
