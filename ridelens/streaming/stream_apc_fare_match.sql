SELECT stop_event_key, boards,
    coalesce(sum(fare_count), 0)::BIGINT AS total_fare_counts,
    count(fare_count) AS fare_rows,
    boards - total_fare_counts AS apc_minus_fare
FROM stop_events LEFT JOIN (FROM typed_fares WHERE counts_riders) USING (stop_event_key)
GROUP BY 1, 2
HAVING apc_minus_fare <> 0
