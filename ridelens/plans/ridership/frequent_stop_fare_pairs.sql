SELECT stop_code, fare_type_key,
    sum(fare_count)::BIGINT AS riders,
    (sum(riders) OVER ())::BIGINT AS total_riders
FROM typed_fares JOIN stop_events USING (stop_event_key)
WHERE is_rider AND fare_count > 0 AND stop_code IS NOT NULL
GROUP BY 1, 2
QUALIFY 500 * riders >= total_riders
