SELECT stop_code,
    count(DISTINCT (route_key, trip, operating_day)) AS run_count,
    sum(boards)::BIGINT AS apc_boards,
    coalesce(sum(fares), 0)::BIGINT AS total_fare_counts,
    round(1000 * (apc_boards - total_fare_counts) / nullif(apc_boards, 0)) / 10 AS pct_unpaid
FROM (
    FROM paid_visits
    WHERE stop_code IS NOT NULL AND boards BETWEEN 0 AND 100
    WINDOW run AS (PARTITION BY route_key, trip, operating_day)
    QUALIFY sum(boards) OVER run > 0 AND sum(fares) OVER run > 0
)
GROUP BY stop_code
