SELECT stop_event_key, completed_key, work_item_key,
    count(completed_key) OVER (PARTITION BY stop_event_key) AS candidate_count
FROM stop_events
LEFT JOIN (FROM work_items JOIN work_records USING (work_item_key)) AS driven
    ON driven.route_key = stop_events.route_key AND driven.trip = stop_events.trip
    AND actual_arrive BETWEEN actual_start AND actual_end
QUALIFY 1 = row_number()
    OVER (PARTITION BY stop_event_key ORDER BY actual_start DESC, completed_key DESC)
