WITH marked AS (
    SELECT *, coalesce(run_ts > lag(run_ts) OVER advert + INTERVAL 168 HOURS, true) AS is_start
    FROM advert_rows
    WINDOW advert AS (PARTITION BY listing_id ORDER BY run_ts, seq)
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY listing_id ORDER BY run_ts, seq) AS number
    FROM marked
)
SELECT
    listing_id, number::INT AS spell_no,
    min(run_ts) AS first_seen, max(run_ts) AS last_seen,
    first(price ORDER BY run_ts, seq) AS first_price,
    last(price ORDER BY run_ts, seq) AS last_price,
    count(DISTINCT run_ts) AS n_runs,
    (epoch_us(last_seen) - epoch_us(first_seen)) / 86400e6 AS days_listed
FROM numbered
GROUP BY listing_id, number
