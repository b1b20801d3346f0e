SELECT route_key, trip, operating_day,
    count(*) AS arrivals,
    min(nearest_hour) AS offset_hours,
    max(abs(arrive_delta_s - 3600 * nearest_hour)) AS max_residual_s
FROM (SELECT *, round(arrive_delta_s / 3600)::BIGINT AS nearest_hour FROM visits)
WHERE arrive_delta_s IS NOT NULL
GROUP BY ALL
HAVING arrivals >= 3 AND max_residual_s <= 900
    AND offset_hours <> 0 AND offset_hours = max(nearest_hour)
