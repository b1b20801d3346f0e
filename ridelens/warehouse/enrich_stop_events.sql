SELECT stop_event_key, service_date, service_day, season_year, season, route_short_name, direction,
    arrive_delta_s, depart_delta_s,
    CASE WHEN NOT at_stop THEN NULL
         WHEN arrive_delta_s < -60 THEN 'early'
         WHEN arrive_delta_s <= 300 THEN 'on_time'
         WHEN arrive_delta_s > 300 THEN 'late'
    END AS arrival_status
FROM timed_events
LEFT JOIN days USING (date_key)
LEFT JOIN routes USING (route_key)
LEFT JOIN pattern_directions USING (pattern_key)
