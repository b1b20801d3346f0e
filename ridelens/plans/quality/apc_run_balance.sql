SELECT route_key, trip, operating_day,
    count(*) AS visit_count,
    count(*) FILTER (boards IS NULL OR alights IS NULL) AS uncounted_visits,
    coalesce(sum(boards), 0)::BIGINT AS total_boards,
    coalesce(sum(alights), 0)::BIGINT AS total_alights,
    total_boards - total_alights AS imbalance,
    min(on_board)::BIGINT AS min_running_load,
    max(abs(on_board - passenger_load))::BIGINT AS max_load_gap
FROM (
    SELECT *,
        sum(coalesce(boards, 0)::BIGINT - coalesce(alights, 0))
            OVER (PARTITION BY route_key, trip, operating_day ORDER BY place) AS on_board
    FROM visits
)
GROUP BY 1, 2, 3
