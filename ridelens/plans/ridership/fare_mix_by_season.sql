SELECT *,
    riders / nullif(sum(riders) OVER (PARTITION BY season_year, season, route_short_name), 0)
        AS route_share,
    sum(riders) OVER (PARTITION BY season_year, season, fare_category)
        / nullif(sum(riders) OVER (PARTITION BY season_year, season), 0) AS network_share
FROM (
    SELECT season_year, season, route_short_name, fare_category, sum(fare_count)::BIGINT AS riders
    FROM routed_fares WHERE counts_riders GROUP BY ALL
)
