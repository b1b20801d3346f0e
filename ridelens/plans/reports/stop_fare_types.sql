SELECT month_number, month_name, day_of_week, route_short_name, route_name, direction, trip,
    stop_code, stop_name,
    sum(if(fare_category = 'cbc', fare_count, 0))::BIGINT AS cbc,
    sum(if(fare_category = 'reg', fare_count, 0))::BIGINT AS reg,
    sum(if(fare_category = 'trl', fare_count, 0))::BIGINT AS trl,
    sum(if(fare_category = 'red', fare_count, 0))::BIGINT AS red,
    sum(if(fare_category = 'snr', fare_count, 0))::BIGINT AS snr,
    sum(if(fare_category = 'spe', fare_count, 0))::BIGINT AS spe,
    sum(if(fare_category = 'psl', fare_count, 0))::BIGINT AS psl,
    sum(if(fare_category = 'ytf', fare_count, 0))::BIGINT AS ytf,
    sum(if(fare_category = 'trn', fare_count, 0))::BIGINT AS trn,
    sum(if(fare_category = 'wsu', fare_count, 0))::BIGINT AS wsu,
    sum(if(fare_category = 'vet', fare_count, 0))::BIGINT AS vet,
    sum(fare_count)::BIGINT AS total
FROM reported_fares SEMI JOIN fare_types USING (fare_type_key)
WHERE counts_riders
GROUP BY ALL
