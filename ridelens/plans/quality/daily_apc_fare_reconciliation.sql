WITH counted AS (
    SELECT {service_date: service_date, route_short_name: route_short_name, trip: trip} AS labels,
        sum(boards)::BIGINT AS apc_boards
    FROM routed_events WHERE boards IS NOT NULL GROUP BY ALL
),
paid AS (
    SELECT {service_date: service_date, route_short_name: route_short_name, trip: trip} AS labels,
        sum(fare_count)::BIGINT AS total_fare_counts
    FROM routed_fares LEFT JOIN stop_events USING (stop_event_key)
    WHERE counts_riders GROUP BY ALL
)
SELECT unnest(labels), apc_boards, total_fare_counts,
    coalesce(apc_boards, 0) - coalesce(total_fare_counts, 0) AS apc_minus_fare,
    CASE WHEN counted.labels IS NULL THEN 'fare_only'
         WHEN paid.labels IS NULL THEN 'apc_only'
         ELSE 'both'
    END AS status
FROM counted FULL JOIN paid USING (labels)
