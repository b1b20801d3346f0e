WITH seen AS (
    FROM directed_events JOIN listed_routes USING (route_short_name)
    WHERE at_stop AND service_date BETWEEN DATE '2025-12-01' AND DATE '2026-12-31'
),
observed AS (
    SELECT season_year, season_number, season, service_day, route_short_name, route_name,
        direction, trip, median(passenger_load) AS median_load,
        count(*) FILTER (arrive_delta_s BETWEEN -60 AND 300) AS on_time_arrivals,
        round(1000 * on_time_arrivals / nullif(count(arrive_delta_s), 0)) / 10
            AS pct_on_time_arrivals,
        count(*) FILTER (arrive_delta_s < -60) AS early_arrivals,
        round(1000 * early_arrivals / nullif(count(arrive_delta_s), 0)) / 10
            AS pct_early_arrivals,
        count(*) FILTER (arrive_delta_s > 300) AS late_arrivals,
        round(1000 * late_arrivals / nullif(count(arrive_delta_s), 0)) / 10
            AS pct_late_arrivals,
        count(arrive_delta_s) AS total_arrival_events,
        count(*) FILTER (depart_delta_s BETWEEN -60 AND 300) AS on_time_departures,
        round(1000 * on_time_departures / nullif(count(depart_delta_s), 0)) / 10
            AS pct_on_time_departures,
        count(*) FILTER (depart_delta_s < -60) AS early_departures,
        round(1000 * early_departures / nullif(count(depart_delta_s), 0)) / 10
            AS pct_early_departures,
        count(*) FILTER (depart_delta_s > 300) AS late_departures,
        round(1000 * late_departures / nullif(count(depart_delta_s), 0)) / 10
            AS pct_late_departures,
        count(depart_delta_s) AS total_departure_events
    FROM seen
    WHERE passenger_load IS NOT NULL AND arrive_delta_s IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
),
operated AS (
    SELECT * EXCLUDE (route_name, dates), count(*) AS route_names, max(dates) AS days_run
    FROM (
        SELECT season_year, season, service_day, route_short_name, route_name, direction, trip,
            count(DISTINCT service_date) AS dates
        FROM seen GROUP BY ALL
    )
    GROUP BY ALL
),
paid AS (
    SELECT season_year, season, service_day, route_short_name, route_name, direction, trip,
        sum(fare_count)::BIGINT AS fares, count(DISTINCT service_date) AS fare_days
    FROM located_fares
    WHERE counts_riders AND service_date BETWEEN DATE '2025-12-01' AND DATE '2026-12-31'
    GROUP BY ALL
)
SELECT season_year, season_number, season, service_day, route_short_name, observed.route_name,
    direction, trip,
    coalesce(round(10 * fares * route_names / days_run) / 10, 0) AS avg_daily_boardings,
    coalesce(fares * route_names, 0) AS total_fare_counts,
    coalesce(fare_days * route_names, 0) AS fare_service_days,
    median_load, COLUMNS('_arrival|_departure')
FROM observed
LEFT JOIN operated USING (season_year, season, service_day, route_short_name, direction, trip)
LEFT JOIN paid USING (season_year, season, service_day, route_short_name, direction, trip)
