WITH items AS (
    SELECT work_item_key, year, month_number, route_short_name, route_key, trip,
        scheduled_start, scheduled_end, sum(miles) AS miles
    FROM revenue_trips WHERE miles IS NOT NULL GROUP BY ALL
),
loads AS (
    SELECT work_item_key, avg(greatest(passenger_load, 0)) AS mean_load
    FROM items JOIN stop_events USING (route_key, trip)
    WHERE scheduled_arrive BETWEEN scheduled_start AND scheduled_end AND passenger_load IS NOT NULL
    GROUP BY ALL
)
SELECT year, month_number, route_short_name,
    count(*) AS trip_count,
    sum(miles) AS revenue_miles,
    count(mean_load) AS counted_trips,
    sum(if(mean_load IS NULL, 0, miles)) AS counted_miles,
    sum(mean_load * miles) * revenue_miles / counted_miles AS passenger_miles
FROM items LEFT JOIN loads USING (work_item_key)
GROUP BY 1, 2, 3
