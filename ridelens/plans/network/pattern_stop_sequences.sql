WITH calls AS (
    SELECT *, (route_key, trip, operating_day) AS run,
        min(scheduled_arrive) OVER (PARTITION BY route_key, trip, operating_day, pattern_key) AS began
    FROM visits
    WHERE pattern_key IS NOT NULL AND pattern_point_key IS NOT NULL
), offsets AS (
    SELECT pattern_key, pattern_point_key, run, min(date_diff('second', began, scheduled_arrive)) AS s
    FROM calls GROUP BY ALL
), points AS (
    SELECT pattern_key, pattern_point_key, median(s) AS offset_s, count(*) AS visited
    FROM offsets GROUP BY ALL
), codes AS (
    SELECT pattern_key, pattern_point_key,
        last(stop_code ORDER BY scheduled_arrive, stop_event_key) AS stop_code
    FROM calls WHERE stop_code IS NOT NULL GROUP BY 1, 2
)
SELECT pattern_key, pattern_point_key,
    row_number() OVER (PARTITION BY pattern_key ORDER BY offset_s, pattern_point_key)::INT
        AS stop_sequence,
    stop_code, offset_s, run_count, run_count - visited AS missed_runs
FROM points
JOIN (SELECT pattern_key, count(DISTINCT run) AS run_count FROM calls GROUP BY 1) USING (pattern_key)
LEFT JOIN codes USING (pattern_key, pattern_point_key)
WHERE 2 * visited > run_count
