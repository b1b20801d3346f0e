SELECT completed_key,
    lag(completed_key) OVER as_driven AS previous_completed_key,
    block_key,
    odometer_start - lag(odometer_end) OVER as_driven AS gap_miles,
    if(gap_miles > 0, 'jump', 'rollback') AS finding
FROM work_records JOIN work_items USING (work_item_key)
WHERE actual_start IS NOT NULL AND isfinite(odometer_start) AND isfinite(odometer_end)
    AND date_key IS NOT NULL AND block_key IS NOT NULL
WINDOW as_driven AS (PARTITION BY date_key, block_key ORDER BY actual_start, completed_key)
QUALIFY abs(gap_miles) > 1
