SELECT item.work_item_key, earlier.work_item_key AS previous_work_item_key,
    date_diff('second', earlier.scheduled_end, item.scheduled_start) AS scheduled_layover_s,
    date_diff('second', earlier.actual_end, item.actual_start) AS actual_layover_s
FROM duty_items AS item JOIN duty_items AS earlier USING (date_key, block_key)
WHERE earlier.place = item.place - 1
