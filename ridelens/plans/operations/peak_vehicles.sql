WITH spans AS (
    SELECT service_date, block_key, actual_start, actual_end
    FROM revenue_items JOIN days USING (date_key) JOIN work_records USING (work_item_key)
    WHERE actual_end > actual_start AND block_key IS NOT NULL
)
SELECT service_date,
    count(DISTINCT block_key) FILTER (actual_start <= peak_at AND peak_at < actual_end)
        AS peak_vehicles,
    peak_at,
    count(DISTINCT block_key) AS blocks_used
FROM spans
JOIN (SELECT DISTINCT service_date, actual_start AS peak_at FROM spans) USING (service_date)
GROUP BY service_date, peak_at
QUALIFY 1 = row_number() OVER (PARTITION BY service_date ORDER BY peak_vehicles DESC, peak_at)
