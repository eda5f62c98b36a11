WITH runs AS (
    SELECT run_ts AS run FROM listings
    UNION SELECT run_ts FROM risk_feed
    UNION SELECT run_ts FROM rate_feed
), inputs AS (
    SELECT
        run AS run_ts,
        (SELECT count(*) FROM listings l WHERE l.run_ts = run) AS n_listings,
        (SELECT count(*) FROM listings l WHERE l.run_ts = run AND price > 0 AND isfinite(price))
            AS n_priced,
        (SELECT count(*) FROM risk_feed g WHERE g.run_ts = run) AS n_risks,
        (SELECT arg_max_null(r.taux_nominal_20ans, seq) FROM rate_feed r WHERE r.run_ts = run)
            AS taux_nominal_20ans
    FROM runs
)
SELECT *,
    CASE
        WHEN n_listings = 0 THEN 'no_listings'
        WHEN taux_nominal_20ans IS NULL THEN 'no_rate'
        WHEN n_priced = 0 THEN 'no_surviving_rows'
        ELSE 'ok'
    END AS verdict
FROM inputs
