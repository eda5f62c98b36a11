WITH delays AS (
    SELECT run_ts::DATE AS run_date,
        if(regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'),
           (epoch_us(run_ts) - epoch_us(try_cast("timestamp" AS TIMESTAMP))) / 1e6, NULL) AS delay
    FROM listings
)
SELECT
    run_date,
    count(*) FILTER (delay IS NULL) AS n_unreadable,
    count(*) FILTER (delay < 0) AS n_future,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS n_on_time,
    count(*) FILTER (delay > 3600) AS n_late,
    avg(delay) FILTER (delay > 3600) AS mean_late_seconds,
    max(delay) FILTER (delay > 3600) AS max_late_seconds
FROM delays
GROUP BY run_date
