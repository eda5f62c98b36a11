SELECT
    run_ts,
    count(*) AS n_raw,
    count(*) FILTER (seq IN (SELECT seq FROM valid_listings)) AS n_valid,
    count(*) FILTER (seq NOT IN (SELECT seq FROM valid_listings)) AS n_rejected,
    count(*) - count(*) FILTER (surface BETWEEN 11 AND 500) AS n_bad_surface,
    count(*) - count(*) FILTER (price > 0 AND price <= 5000000) AS n_bad_price
FROM listings
GROUP BY run_ts
