WITH counted AS (
    SELECT month_number, month_name, day_of_week, route_short_name, route_name, direction, trip,
        stop_code, stop_name, sum(boards)::BIGINT AS apc_boards
    FROM reported_events GROUP BY ALL
),
paid AS (
    SELECT month_number, month_name, day_of_week, route_short_name, route_name, direction, trip,
        stop_code, stop_name, sum(fare_count)::BIGINT AS fares
    FROM reported_fares WHERE is_rider GROUP BY ALL
)
SELECT counted.*,
    coalesce(fares, 0) AS total_fare_counts,
    apc_boards - total_fare_counts AS apc_minus_fare,
    round(1000 * total_fare_counts / nullif(apc_boards, 0)) / 10 AS fare_pct_of_apc
FROM counted
LEFT JOIN paid USING (month_number, day_of_week, route_short_name, direction, trip, stop_code)
