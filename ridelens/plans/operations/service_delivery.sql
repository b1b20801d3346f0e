SELECT year, month_number, route_short_name,
    count(*) AS scheduled_trips,
    count(*) FILTER (records = 0) AS missed_trips,
    count(*) FILTER (records > 1) AS multi_record_trips,
    sum(minutes)::BIGINT AS scheduled_min,
    sum(if(records = 0, minutes, 0))::BIGINT AS missed_min,
    round(1000 * (count(*) - missed_trips) / count(*)) / 10 AS pct_operated
FROM (
    SELECT work_item_key, year, month_number, route_short_name,
        greatest(scheduled_min, 0) AS minutes, count(completed_key) AS records
    FROM scheduled_trips LEFT JOIN work_records USING (work_item_key)
    GROUP BY ALL
)
GROUP BY 1, 2, 3
