WITH observed AS (
    SELECT month_number, month_name, service_day, route_short_name, route_name, direction, trip,
        count(*) FILTER (arrive_delta_s BETWEEN -60 AND 300) AS on_time_arrivals,
        round(1000 * on_time_arrivals / nullif(count(arrive_delta_s), 0)) / 10
            AS pct_on_time_arrivals,
        count(*) FILTER (arrive_delta_s < -60) AS early_arrivals,
        round(1000 * early_arrivals / nullif(count(arrive_delta_s), 0)) / 10
            AS pct_early_arrivals,
        count(*) FILTER (arrive_delta_s > 300) AS late_arrivals,
        round(1000 * late_arrivals / nullif(count(arrive_delta_s), 0)) / 10
            AS pct_late_arrivals,
        median(passenger_load) AS median_load
    FROM reported_events
    WHERE at_stop AND passenger_load IS NOT NULL AND arrive_delta_s IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
paid AS (
    SELECT month_number, month_name, service_day, route_short_name, route_name, direction, trip,
        sum(fare_count)::BIGINT AS fares
    FROM reported_fares WHERE counts_riders GROUP BY ALL
)
SELECT month_number, observed.month_name, service_day, route_short_name, observed.route_name,
    direction, trip, coalesce(fares, 0) AS total_fare_counts, median_load, COLUMNS('_arrivals$')
FROM observed LEFT JOIN paid USING (month_number, service_day, route_short_name, direction, trip)
