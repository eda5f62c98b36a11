WITH runs AS (
    SELECT run_ts FROM listings
    UNION SELECT run_ts FROM risk_feed
    UNION SELECT run_ts FROM rate_feed
)
SELECT
    strftime(runs.run_ts, '%Y%m%d_%H%M%S') AS batch_id,
    count(seq) AS n_listings,
    coalesce(sum(price), 0) AS total_price,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
    (SELECT count(*) FROM risk_feed r WHERE r.run_ts = runs.run_ts) AS n_risks,
    (SELECT arg_max_null(taux_nominal_20ans, r.seq) FROM rate_feed r WHERE r.run_ts = runs.run_ts)
        AS taux_nominal_20ans
FROM runs LEFT JOIN valid_listings l ON l.run_ts = runs.run_ts
GROUP BY runs.run_ts
