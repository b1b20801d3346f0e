SELECT stop_event_key, completed_key, fare_type_key, fare_count, service_date, route_short_name,
    direction, trip, stop_code, fare_category
FROM typed_fares
LEFT JOIN days USING (date_key)
LEFT JOIN (FROM completed_work JOIN routes USING (route_key)) USING (completed_key)
LEFT JOIN (FROM stop_events LEFT JOIN pattern_directions USING (pattern_key)) USING (stop_event_key)
