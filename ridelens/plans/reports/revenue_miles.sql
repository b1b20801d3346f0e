SELECT DISTINCT month_name, route_short_name, planned_direction AS direction,
    sum(miles) AS revenue_miles, count(*) AS trip_count
FROM reported_trips
WHERE miles IS NOT NULL
GROUP BY month_number, month_name, route_short_name, route_name, planned_direction
