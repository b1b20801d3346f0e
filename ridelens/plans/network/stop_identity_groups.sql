WITH RECURSIVE known_as AS (
    SELECT DISTINCT stop_code,
        nullif(trim(regexp_replace(
            translate(
                split_part(stop_name, chr(10), 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ), ' +', ' ', 'g'
        ), ' '), '') AS name
    FROM stop_events WHERE stop_code IS NOT NULL
),
reached (origin, stop_code) AS (
    SELECT stop_code, stop_code FROM known_as
    UNION
    SELECT origin, namesake.stop_code
    FROM reached JOIN known_as USING (stop_code) JOIN known_as AS namesake USING (name)
)
SELECT origin AS stop_code,
    min(reached.stop_code) AS place_code,
    count(DISTINCT reached.stop_code) AS code_count,
    coalesce(sum(boards), 0)::BIGINT AS place_boards
FROM reached JOIN stop_events USING (stop_code)
GROUP BY origin
