WITH runs AS (
    SELECT run_ts FROM listings
    UNION SELECT run_ts FROM risk_responses
    UNION SELECT run_ts FROM rate_pages
), last_pages AS (
    FROM page_rates QUALIFY page_id = max(page_id) OVER (PARTITION BY run_ts)
)
SELECT
    run_ts, page_id,
    coalesce(p.used_fallback, true) AS used_fallback,
    coalesce(p.taux_nominal_20ans, 4.7) AS taux_nominal_20ans,
    coalesce(p.taux_usure <= 20, true) AS is_consistent
FROM runs LEFT JOIN last_pages p USING (run_ts)
