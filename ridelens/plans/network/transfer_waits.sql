WITH calls AS (
    SELECT stop_event_key, stop_code, route_short_name, alights,
        floor(epoch(actual_arrive))::BIGINT AS arrived,
        floor(epoch(actual_depart))::BIGINT AS departed
    FROM timed_events JOIN routes USING (route_key)
    WHERE at_stop AND stop_code IS NOT NULL AND route_short_name IS NOT NULL
),
-- A connection leaves in the hour of the arrival or in the next one.
onward AS (SELECT *, departed // 3600 - unnest([0, 1]) AS arrival_hour FROM calls)
SELECT inbound.stop_event_key, inbound.stop_code,
    inbound.route_short_name AS from_route,
    onward.route_short_name AS to_route,
    onward.stop_event_key AS next_event_key,
    onward.departed - inbound.arrived AS wait_s
FROM calls AS inbound
LEFT JOIN onward
    ON onward.stop_code = inbound.stop_code AND arrival_hour = inbound.arrived // 3600
    AND onward.route_short_name <> inbound.route_short_name
    AND onward.departed BETWEEN inbound.arrived + 60 AND inbound.arrived + 3600
WHERE inbound.alights > 0 AND inbound.arrived IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY inbound.stop_event_key ORDER BY wait_s, next_event_key)
