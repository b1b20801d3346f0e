WITH cleaned AS (
    SELECT stop_event_key, route_key, trip, operating_day, place,
        if(boards BETWEEN 0 AND 100 AND place < max(place) OVER run, boards, 0) AS ons,
        if(alights BETWEEN 0 AND 100 AND place > 1, alights, 0) AS offs
    FROM visits
    WINDOW run AS (PARTITION BY route_key, trip, operating_day)
), running AS (
    SELECT *, sum(ons) OVER run AS all_ons, sum(offs) OVER run AS all_offs,
        sum(ons) OVER (run ORDER BY place) AS ons_so_far,
        sum(offs) OVER (run ORDER BY place) AS offs_so_far
    FROM cleaned
    WINDOW run AS (PARTITION BY route_key, trip, operating_day)
), scaled AS (
    SELECT *, if(all_ons * all_offs > 0, ceil((all_ons + all_offs) / 2), NULL) AS goal,
        round(ons_so_far * goal / all_ons)::BIGINT AS boarded,
        round((ons_so_far - ons) * goal / all_ons)::BIGINT AS boarded_before,
        least(round(offs_so_far * goal / all_offs)::BIGINT, boarded_before) AS alighted
    FROM running
)
SELECT stop_event_key, route_key, trip, operating_day,
    boarded - boarded_before AS balanced_boards,
    alighted - lag(alighted, 1, 0) OVER (PARTITION BY route_key, trip, operating_day ORDER BY place)
        AS balanced_alights,
    boarded - alighted AS balanced_load
FROM scaled
