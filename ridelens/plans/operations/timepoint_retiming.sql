WITH shifted AS (
    SELECT *, unnest(range(-10, 11))::INTEGER AS shift
    FROM timed_events JOIN pattern_points USING (pattern_point_key)
    WHERE at_stop AND is_time_point = 1 AND depart_delta_s IS NOT NULL
        AND route_key IS NOT NULL AND trip IS NOT NULL
)
SELECT route_key, trip, pattern_point_key,
    count(*) AS departures,
    shift AS best_shift_min,
    count(*) FILTER (depart_delta_s BETWEEN -60 AND 300) AS on_time_now,
    count(*) FILTER (depart_delta_s - 60 * shift BETWEEN -60 AND 300) AS on_time_after
FROM shifted
GROUP BY route_key, trip, pattern_point_key, shift
HAVING departures >= 5
QUALIFY 1 = row_number() OVER (
    PARTITION BY route_key, trip, pattern_point_key ORDER BY on_time_after DESC, abs(shift), shift
)
