WITH RECURSIVE served AS (
    SELECT route_short_name AS route, list(DISTINCT stop_code) AS stops
    FROM timed_events JOIN routes USING (route_key)
    WHERE at_stop AND stop_code IS NOT NULL
    GROUP BY ALL
),
matrix AS (
    SELECT a.route AS from_route, b.route AS to_route,
        len(list_intersect(a.stops, b.stops)) AS shared_stops
    FROM served AS a JOIN served AS b ON a.route <> b.route
),
ways (from_route, to_route, changes) AS (
    SELECT route, route, 0 FROM served
    UNION
    SELECT ways.from_route, matrix.to_route, changes + 1
    FROM ways JOIN matrix ON matrix.from_route = ways.to_route
    WHERE shared_stops > 0 AND changes < (SELECT count(*) FROM served)
)
SELECT matrix.*, min(changes) AS transfers
FROM matrix LEFT JOIN ways USING (from_route, to_route)
GROUP BY ALL
