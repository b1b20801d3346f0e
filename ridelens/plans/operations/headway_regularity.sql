WITH gaps AS (
    SELECT route_key, pattern_point_key, operating_day,
        row_number() OVER as_planned AS planned_place,
        date_diff('second', lag(scheduled_arrive) OVER as_planned, scheduled_arrive) AS planned_gap,
        row_number() OVER as_run AS run_place,
        date_diff('second', lag(actual_arrive) OVER as_run, actual_arrive) AS run_gap
    FROM visits
    WHERE pattern_point_key IS NOT NULL AND actual_arrive IS NOT NULL
    WINDOW same_day AS (PARTITION BY route_key, pattern_point_key, operating_day),
        as_planned AS (same_day ORDER BY scheduled_arrive, stop_event_key),
        as_run AS (same_day ORDER BY actual_arrive, stop_event_key)
)
SELECT route_key, pattern_point_key,
    count(*) AS headway_count,
    count(*) FILTER (run.run_gap < planned.planned_gap / 2) AS bunched_count,
    sum(planned.planned_gap ** 2) / nullif(2 * sum(planned.planned_gap), 0) AS scheduled_wait_s,
    sum(run.run_gap ** 2) / nullif(2 * sum(run.run_gap), 0) AS actual_wait_s
FROM gaps AS planned JOIN gaps AS run USING (route_key, pattern_point_key, operating_day)
WHERE planned.planned_place = run.run_place AND run.run_place > 1
GROUP BY ALL
