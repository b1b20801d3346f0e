WITH items AS (
    SELECT *,
        date_diff('second', scheduled_start, actual_start) AS start_delay_s,
        lag(actual_end) OVER (PARTITION BY date_key, block_key ORDER BY place) AS free_at,
        coalesce(start_delay_s > 300 AND date_diff('second', scheduled_start, free_at) > 0, false)
            AS knocked_on
    FROM duty_items
)
SELECT item.work_item_key, item.start_delay_s,
    arg_max(earlier.work_item_key, earlier.place) AS root_work_item_key,
    min(item.place - earlier.place)::INTEGER AS chain_depth
FROM items AS item JOIN items AS earlier USING (date_key, block_key)
WHERE item.knocked_on AND NOT earlier.knocked_on AND earlier.place < item.place
GROUP BY ALL
