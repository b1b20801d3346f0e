SELECT year, month_number, route_short_name,
    sum(fare_count)::BIGINT AS summed_fares,
    (sum(fare_count) FILTER (copy_number = 1))::BIGINT AS distinct_row_fares,
    (sum(fare_count) FILTER (size_rank = 1))::BIGINT AS peak_fares,
    round(1000 * peak_fares / nullif(summed_fares, 0)) / 10 AS peak_pct_of_sum
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY stop_event_key, completed_key, date_key, fare_type_key, fare_count
        ) AS copy_number,
        row_number() OVER (
            PARTITION BY completed_key, date_key, fare_type_key ORDER BY fare_count DESC
        ) AS size_rank
    FROM routed_fares WHERE counts_riders
)
GROUP BY 1, 2, 3
