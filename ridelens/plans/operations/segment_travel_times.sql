SELECT from_stop, to_stop, hour_of_day,
    count(*) AS passage_count,
    avg(travel_s) AS mean_s,
    median(travel_s) AS median_s,
    quantile_cont(travel_s, 0.9) AS p90_s
FROM (
    SELECT here.stop_code AS from_stop, there.stop_code AS to_stop,
        hour(here.scheduled_arrive)::INTEGER AS hour_of_day,
        date_diff('second', here.actual_depart, there.actual_arrive) AS travel_s
    FROM visits AS here JOIN visits AS there USING (route_key, trip, operating_day)
    WHERE there.place = here.place + 1
)
WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL AND travel_s >= 0
GROUP BY ALL
