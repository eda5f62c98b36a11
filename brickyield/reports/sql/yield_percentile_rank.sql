SELECT
    listing_id, rentabilite_brute,
    rank() OVER (ORDER BY rentabilite_brute DESC) AS national_rank,
    100 * cume_dist() OVER (ORDER BY rentabilite_brute) AS national_percentile,
    CASE WHEN code_insee IS NOT NULL
        THEN rank() OVER (PARTITION BY code_insee ORDER BY rentabilite_brute DESC)
    END AS commune_rank,
    CASE WHEN code_insee IS NOT NULL
        THEN 100 * cume_dist() OVER (PARTITION BY code_insee ORDER BY rentabilite_brute)
    END AS commune_percentile
FROM fact_listings
WHERE isfinite(rentabilite_brute)
