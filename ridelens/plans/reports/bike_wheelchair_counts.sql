SELECT *, bike_count + wheelchair_count AS total_count
FROM (
    SELECT month_number, month_name, day_of_week, route_short_name, route_name, direction, trip,
        stop_code, stop_name,
        sum(if(fare_category = 'bicycle', fare_count, 0))::BIGINT AS bike_count,
        coalesce(sum(lift_cycles), 0)::BIGINT AS wheelchair_count
    FROM reported_fares GROUP BY ALL
)
WHERE total_count > 0
