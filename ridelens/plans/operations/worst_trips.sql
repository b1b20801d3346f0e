SELECT year, month_number, route_short_name,
    (row_number() OVER (
        PARTITION BY year, month_number, route_short_name
        ORDER BY late_share DESC, arrivals DESC, trip
    ))::INTEGER AS trip_rank,
    trip, arrivals, late_arrivals, late_share
FROM (
    SELECT year, month_number, route_short_name, trip,
        count(*) AS arrivals,
        count(*) FILTER (arrive_delta_s > 300) AS late_arrivals,
        late_arrivals / arrivals AS late_share
    FROM routed_events
    WHERE at_stop AND arrive_delta_s IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
WHERE arrivals >= 20 AND late_arrivals > 0 AND COLUMNS(*) IS NOT NULL
QUALIFY trip_rank <= 5
