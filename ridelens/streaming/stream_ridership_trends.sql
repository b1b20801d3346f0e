SELECT year, month_number, route_short_name,
    sum(fare_count)::BIGINT AS total_fare_counts,
    count(DISTINCT completed_key) AS work_records
FROM peak_fares
GROUP BY ALL
