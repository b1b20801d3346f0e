WITH RECURSIVE links AS (
    SELECT here.stop_code, there.stop_code AS next_stop,
        min(date_diff('second', here.scheduled_arrive, there.scheduled_arrive)) AS seconds
    FROM visits AS here JOIN visits AS there USING (route_key, trip, operating_day)
    WHERE there.place = here.place + 1 AND here.stop_code <> there.stop_code
    GROUP BY ALL
),
stops AS (
    SELECT stop_code, count(*) AS calls FROM visits WHERE stop_code IS NOT NULL GROUP BY ALL
),
-- The shortest ride to each stop over exactly link_count links.
rides (stop_code, ride_s, link_count) AS (
    (SELECT stop_code, 0::BIGINT, 0 FROM stops ORDER BY calls DESC, stop_code LIMIT 1)
    UNION ALL
    SELECT next_stop, min(ride_s + seconds), link_count + 1
    FROM rides JOIN links USING (stop_code)
    WHERE link_count < (SELECT count(*) FROM stops)
    GROUP BY ALL
)
SELECT stop_code, ride_s, link_count
FROM stops LEFT JOIN rides USING (stop_code)
QUALIFY 1 = row_number() OVER (PARTITION BY stop_code ORDER BY ride_s, link_count)
