SELECT DISTINCT month_name, route_short_name, direction, sum(actual_min) / 60 AS revenue_hours
FROM reported_trips
WHERE actual_min IS NOT NULL
GROUP BY month_number, month_name, route_short_name, route_name, direction
