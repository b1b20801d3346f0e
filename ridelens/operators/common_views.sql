-- Views that the SQL definitions of the jobs build on.
WITH
listed_routes AS (
    SELECT unnest(string_split(
        '1 2 3 10 20 25 26 26s 27 40 41 42 47 48 50 64 65 67 68 123 123s 170 225 240', ' '
    )) AS route_short_name
),
days AS (
    SELECT *,
        CASE WHEN day_of_week IN ('Saturday', 'Sunday') THEN day_of_week
             WHEN day_of_week IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')
             THEN 'Weekday'
        END AS service_day,
        year + if(month_number = 12, 1, 0) AS season_year,
        if(month_number BETWEEN 1 AND 12, month_number % 12 // 3 + 1, NULL) AS season_number,
        ['Winter', 'Spring', 'Summer', 'Fall'][season_number] AS season,
        year(service_date) = 2026 AS in_report_year
    FROM calendar
),
pattern_directions AS (
    SELECT pattern_key, direction FROM patterns JOIN directions USING (direction_key)
),
timed_events AS (
    SELECT *,
        coalesce(in_between <> 1, false) AS at_stop,
        date_diff('second', scheduled_arrive, actual_arrive) AS arrive_delta_s,
        date_diff('second', scheduled_depart, actual_depart) AS depart_delta_s,
        date_diff('second', actual_arrive, actual_depart) AS dwell_s,
        (scheduled_arrive - INTERVAL 3 HOUR)::DATE AS operating_day
    FROM stop_events
),
routed_events AS (
    FROM timed_events JOIN days USING (date_key) JOIN routes USING (route_key)
),
directed_events AS (
    FROM routed_events JOIN pattern_directions USING (pattern_key)
),
reported_events AS (
    FROM directed_events JOIN listed_routes USING (route_short_name) WHERE in_report_year
),
adherence_events AS (
    FROM timed_events
    JOIN days USING (date_key)
    JOIN listed_routes ON route_short_name = event_route_short_name
    JOIN directions ON direction_key = event_direction_key
    WHERE in_report_year AND at_stop AND arrive_delta_s + depart_delta_s IS NOT NULL
),
visits AS (
    SELECT *,
        row_number() OVER (PARTITION BY route_key, trip, operating_day ORDER BY scheduled_arrive)
            AS place
    FROM timed_events
    WHERE stop_event_key IN (
        SELECT max(stop_event_key) FROM timed_events
        WHERE at_stop AND route_key IS NOT NULL AND trip IS NOT NULL AND operating_day IS NOT NULL
        GROUP BY route_key, trip, scheduled_arrive
    )
),
fare_categories AS (
    SELECT fare_category, unnest(type_keys) AS fare_type_key
    FROM (VALUES
        ('cbc', [7]), ('reg', [1, 13, 23, 24, 25]), ('trl', [2, 19]), ('red', [3, 15, 16]),
        ('snr', [4]), ('spe', [17]), ('psl', [6, 8, 18]), ('ytf', [10, 12]), ('trn', [5]),
        ('wsu', [21]), ('vet', [22]), ('bicycle', [11]), ('non_rider', [9, 14, 20])
    ) AS listed (fare_category, type_keys)
),
typed_fares AS (
    SELECT fare_events.*,
        if(fare_type_key IS NULL, NULL, coalesce(fare_category, 'other')) AS fare_category,
        fare_type_key NOT IN (9, 11, 14, 20) AS is_rider,
        is_rider AND fare_count IS NOT NULL AS counts_riders
    FROM fare_events LEFT JOIN fare_categories USING (fare_type_key)
),
paid_visits AS (
    FROM visits
    LEFT JOIN (
        SELECT route_key, trip, scheduled_arrive, sum(fare_count) AS fares
        FROM timed_events JOIN typed_fares USING (stop_event_key)
        WHERE at_stop AND counts_riders GROUP BY ALL
    ) USING (route_key, trip, scheduled_arrive)
),
routed_fares AS (
    FROM typed_fares
    JOIN days USING (date_key)
    JOIN (SELECT completed_key, route_key FROM completed_work) USING (completed_key)
    JOIN routes USING (route_key)
),
located_fares AS (
    FROM routed_fares
    JOIN (SELECT * EXCLUDE (date_key, route_key) FROM stop_events) USING (stop_event_key)
    JOIN pattern_directions USING (pattern_key)
),
reported_fares AS (
    FROM located_fares JOIN listed_routes USING (route_short_name) WHERE in_report_year
),
peak_fares AS (
    FROM routed_fares
    WHERE counts_riders
    QUALIFY 1 = row_number()
        OVER (PARTITION BY date_key, completed_key, fare_type_key ORDER BY fare_count DESC)
),
work_records AS (
    SELECT * RENAME (route_key AS signed_route_key, pattern_key AS signed_pattern_key),
        date_diff('minute', actual_start, actual_end) AS actual_min,
        odometer_end - odometer_start AS advance,
        if(isfinite(advance) AND advance > 0, advance, NULL) AS miles
    FROM completed_work
),
revenue_items AS (
    SELECT *, date_diff('minute', scheduled_start, scheduled_end) AS scheduled_min
    FROM work_items JOIN work_item_types USING (item_type_key)
    WHERE item_type_code = 2
),
scheduled_trips AS (
    FROM revenue_items JOIN days USING (date_key) JOIN routes USING (route_key)
),
revenue_trips AS (
    SELECT trips.*, work_records.* EXCLUDE (work_item_key),
        planned.direction AS planned_direction,
        signed_in.direction,
        actual_min > 5 AND 2 * actual_min > scheduled_min AS plausible
    FROM scheduled_trips AS trips
    JOIN work_records USING (work_item_key)
    LEFT JOIN pattern_directions AS planned ON planned.pattern_key = trips.pattern_key
    LEFT JOIN pattern_directions AS signed_in ON signed_in.pattern_key = signed_pattern_key
),
reported_trips AS (
    FROM revenue_trips JOIN listed_routes USING (route_short_name) WHERE in_report_year
),
duty_items AS (
    SELECT *,
        row_number() OVER (PARTITION BY date_key, block_key ORDER BY scheduled_start, work_item_key)
            AS place
    FROM revenue_items
    LEFT JOIN (
        SELECT work_item_key, min(actual_start) AS actual_start, max(actual_end) AS actual_end
        FROM completed_work GROUP BY ALL
    ) USING (work_item_key)
    WHERE scheduled_min IS NOT NULL AND date_key IS NOT NULL AND block_key IS NOT NULL
)
