SELECT date_trunc('hour', date_creation) AS hour_start, count(*) AS nb_annonces
FROM fact_listings
GROUP BY ALL
ORDER BY hour_start NULLS LAST
