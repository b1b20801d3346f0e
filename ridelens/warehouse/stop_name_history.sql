WITH daily AS (
    SELECT stop_code, service_date, stop_name
    FROM stop_events JOIN days USING (date_key)
    WHERE stop_code IS NOT NULL AND stop_name IS NOT NULL AND service_date IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY 1 = row_number()
        OVER (PARTITION BY stop_code, service_date ORDER BY count(*) DESC, stop_name)
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY stop_code ORDER BY service_date)
        - row_number() OVER (PARTITION BY stop_code, stop_name ORDER BY service_date) AS stretch,
        lead(service_date) OVER (PARTITION BY stop_code ORDER BY service_date) AS next_date
    FROM daily
)
SELECT stop_code,
    min(service_date) AS valid_from,
    last(next_date ORDER BY service_date) AS valid_to,
    stop_name,
    count(*) AS observed_days
FROM numbered
GROUP BY stop_code, stop_name, stretch
