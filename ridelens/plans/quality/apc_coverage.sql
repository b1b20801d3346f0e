SELECT strftime(operating_day, '%Y-%m') AS year_month, route_short_name,
    count(*) AS run_count,
    count(*) FILTER (counted) AS counted_runs,
    count(*) FILTER (counted AND stuck) AS stuck_counter_runs,
    count(*) FILTER (counted AND NOT stuck AND 10 * abs(ons - offs) <= greatest(ons, offs))
        AS usable_runs,
    round(1000 * usable_runs / run_count) / 10 AS pct_usable
FROM (
    SELECT route_key, trip, operating_day, sum(boards) AS ons, sum(alights) AS offs,
        bool_and(coalesce(boards BETWEEN 0 AND 100 AND alights BETWEEN 0 AND 100, false)) AS counted,
        ons + offs = 0 AND coalesce(sum(fares), 0) > 0 AS stuck
    FROM paid_visits GROUP BY 1, 2, 3
)
JOIN routes USING (route_key)
GROUP BY 1, 2
