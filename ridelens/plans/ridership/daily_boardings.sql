SELECT seen.*,
    coalesce(fares, 0) AS total_fare_counts,
    coalesce(fare_days, 0) AS fare_service_days,
    coalesce(round(10 * fares / nullif(observed_days, 0)) / 10, 0) AS avg_daily_boardings
FROM (
    SELECT season_year, season, service_day, route_short_name,
        count(DISTINCT service_date) AS observed_days
    FROM routed_events WHERE at_stop GROUP BY ALL
) AS seen
LEFT JOIN (
    SELECT season_year, season, service_day, route_short_name,
        sum(fare_count)::BIGINT AS fares, count(DISTINCT service_date) AS fare_days
    FROM routed_fares WHERE counts_riders GROUP BY ALL
) USING (season_year, season, service_day, route_short_name)
WHERE season_year IS NOT NULL AND season IS NOT NULL AND service_day IS NOT NULL
    AND route_short_name IS NOT NULL
