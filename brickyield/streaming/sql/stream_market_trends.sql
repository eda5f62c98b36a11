SELECT
    ville, try_cast(batch_date AS DATE) AS date_jour,
    avg(prix_m2) AS prix_m2_moyen, count(*)::INT AS nb_annonces
FROM (SELECT DISTINCT * EXCLUDE (seq, run_ts) FROM valid_listings)
WHERE ville IS NOT NULL AND strftime(date_jour, '%Y-%m-%d') = batch_date
GROUP BY ALL
