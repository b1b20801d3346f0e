SELECT service_date, route_short_name,
    count(*) AS record_count,
    coalesce(sum(actual_min), 0) / 60 AS revenue_hours,
    coalesce(sum(miles), 0) AS revenue_miles,
    count(*) - count(miles) AS bad_odometer_records
FROM revenue_trips
GROUP BY ALL
