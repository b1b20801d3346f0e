WITH months AS (
    SELECT year, month_number, route_short_name, sum(fare_count)::BIGINT AS riders
    FROM peak_fares
    WHERE year IS NOT NULL AND month_number IS NOT NULL AND route_short_name IS NOT NULL
    GROUP BY ALL
),
history AS (
    SELECT months.*, past.riders AS past_riders, past.year = months.year AS same_year,
        12 * (months.year - past.year) + months.month_number - past.month_number AS age
    FROM months JOIN months AS past USING (route_short_name)
)
SELECT year, month_number, route_short_name, riders,
    max(past_riders) FILTER (age = 12) AS prior_year_riders,
    100 * (riders - prior_year_riders) / nullif(prior_year_riders, 0) AS change_pct,
    (sum(past_riders) FILTER (same_year AND age >= 0))::BIGINT AS ytd_riders,
    (sum(past_riders) FILTER (age BETWEEN 0 AND 11))::BIGINT AS trailing_12m_riders
FROM history
GROUP BY 1, 2, 3, 4
