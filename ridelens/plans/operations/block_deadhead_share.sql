SELECT block_key,
    sum(if(item_type_code = 2 AND actual_min > 0, actual_min, 0))::BIGINT AS revenue_min,
    sum(if(item_type_code <> 2 AND actual_min > 0, actual_min, 0))::BIGINT AS deadhead_min,
    coalesce(sum(miles) FILTER (item_type_code = 2), 0) AS revenue_miles,
    coalesce(sum(miles) FILTER (item_type_code <> 2), 0) AS deadhead_miles,
    deadhead_miles / nullif(revenue_miles + deadhead_miles, 0) AS deadhead_mile_share
FROM blocks
LEFT JOIN work_items USING (block_key)
LEFT JOIN work_item_types USING (item_type_key)
LEFT JOIN work_records USING (work_item_key)
GROUP BY block_key
