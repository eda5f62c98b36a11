WITH checked AS (
    SELECT *, EXISTS (FROM risk_feed g WHERE g.run_ts = l.run_ts AND g.code_insee = l.code_insee)
        AS is_covered
    FROM listings l
)
SELECT
    run_ts,
    count(*) AS n_listings,
    count(*) FILTER (price > 0 AND isfinite(price)) AS n_enriched,
    count(*) FILTER (NOT is_covered) AS n_without_risks,
    n_without_risks / n_listings AS share_without_risks
FROM checked
GROUP BY run_ts
