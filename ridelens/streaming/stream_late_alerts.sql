SELECT route_key, trip, operating_day, stop_event_key, stop_code, arrive_delta_s
FROM (
    FROM visits
    WHERE arrive_delta_s > 300
    QUALIFY place - 2 = lag(place, 2)
        OVER (PARTITION BY route_key, trip, operating_day ORDER BY place)
)
QUALIFY place = min(place) OVER (PARTITION BY route_key, trip, operating_day)
