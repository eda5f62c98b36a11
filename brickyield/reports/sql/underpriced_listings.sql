SELECT
    seq, id, code_insee, prix_m2,
    count(*) OVER peers AS n_peers,
    avg(prix_m2) OVER peers AS market_prix_m2,
    prix_m2 / market_prix_m2 AS price_ratio
FROM valid_listings
WHERE code_insee IS NOT NULL
WINDOW peers AS (
    PARTITION BY code_insee ORDER BY run_ts
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY n_peers >= 10 AND price_ratio < 0.8
