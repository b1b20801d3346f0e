WITH stops AS (
    SELECT year, stop_code,
        sum(greatest(boards, 0)::BIGINT + greatest(alights, 0))::BIGINT AS activity,
        count(DISTINCT service_date) AS observed_days
    FROM timed_events JOIN days USING (date_key)
    WHERE at_stop AND stop_code IS NOT NULL
    GROUP BY ALL
)
SELECT stops.*,
    1 + count(*) FILTER (other.activity > stops.activity) AS stop_rank,
    sum(other.activity) FILTER (other.activity >= stops.activity) / nullif(sum(other.activity), 0)
        AS cumulative_share
FROM stops JOIN stops AS other USING (year)
GROUP BY ALL
