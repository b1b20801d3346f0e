SELECT month_number, month_name, service_day, route_short_name, direction, trip,
    count(*) FILTER (arrive_delta_s < -60) AS early_arrivals,
    round(1000 * early_arrivals / nullif(count(arrive_delta_s), 0)) / 10
        AS pct_early_arrivals,
    count(*) FILTER (arrive_delta_s BETWEEN -60 AND 300) AS on_time_arrivals,
    round(1000 * on_time_arrivals / nullif(count(arrive_delta_s), 0)) / 10
        AS pct_on_time_arrivals,
    count(*) FILTER (arrive_delta_s > 300) AS late_arrivals,
    round(1000 * late_arrivals / nullif(count(arrive_delta_s), 0)) / 10
        AS pct_late_arrivals,
    count(*) FILTER (depart_delta_s < -60) AS early_departures,
    round(1000 * early_departures / nullif(count(depart_delta_s), 0)) / 10
        AS pct_early_departures,
    count(*) FILTER (depart_delta_s BETWEEN -60 AND 300) AS on_time_departures,
    round(1000 * on_time_departures / nullif(count(depart_delta_s), 0)) / 10
        AS pct_on_time_departures,
    count(*) FILTER (depart_delta_s > 300) AS late_departures,
    round(1000 * late_departures / nullif(count(depart_delta_s), 0)) / 10
        AS pct_late_departures,
    count(*) AS total_stop_events
FROM adherence_events
GROUP BY 1, 2, 3, 4, 5, 6
