SELECT year::VARCHAR AS year, month_number, month_name,
    printf('%d-%02d', peak_fares.year, month_number) AS year_month,
    route_short_name, route_name,
    sum(fare_count)::BIGINT AS total_fare_counts
FROM peak_fares JOIN listed_routes USING (route_short_name)
WHERE service_date BETWEEN DATE '2023-01-01' AND DATE '2027-01-15'
GROUP BY ALL
