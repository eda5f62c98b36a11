WITH hours AS (
    SELECT date_trunc('hour', date_creation) AS hour, count(*) AS n FROM fact_listings GROUP BY ALL
)
SELECT
    max(earlier.hour) + INTERVAL 1 HOUR AS gap_start,
    later.hour AS gap_end,
    date_diff('hour', gap_start, gap_end) AS n_hours,
    later.n AS n_facts_after
FROM hours later JOIN hours earlier ON earlier.hour < later.hour
GROUP BY later.hour, later.n
HAVING n_hours > 0
