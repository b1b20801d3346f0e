SELECT year, month_number, route_short_name,
    coalesce(sum(fare_count), 0)::BIGINT AS riders,
    coalesce(sum(actual_min), 0) / 60 AS revenue_hours,
    coalesce(sum(miles), 0) AS revenue_miles,
    if(revenue_hours > 0, riders / revenue_hours, NULL) AS riders_per_hour,
    if(revenue_miles > 0, riders / revenue_miles, NULL) AS riders_per_mile
FROM (FROM revenue_trips UNION ALL BY NAME FROM routed_fares WHERE counts_riders)
GROUP BY 1, 2, 3
