SELECT completed_key, work_item_key, scheduled_min, actual_min, miles,
    actual_min IS NOT NULL AS hours_ok,
    miles IS NOT NULL AS miles_ok,
    (actual_min > 5 AND 2 * actual_min > scheduled_min) IS TRUE AS runtime_ok
FROM revenue_items JOIN work_records USING (work_item_key)
