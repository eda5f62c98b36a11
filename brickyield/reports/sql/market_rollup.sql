WITH weekly AS (
    SELECT date_trunc('week', run_ts)::DATE AS week_start, code_insee, prix_m2
    FROM advert_rows
    QUALIFY seq = max(seq) OVER (PARTITION BY week_start, listing_id)
)
SELECT
    week_start,
    CASE grouping(departement, code_insee)
        WHEN 0 THEN 'commune' WHEN 1 THEN 'departement' ELSE 'national'
    END AS geo_level,
    departement, code_insee,
    count(*) AS nb_annonces, avg(prix_m2) AS prix_m2_moyen, median(prix_m2) AS prix_m2_median
FROM weekly LEFT JOIN dim_location USING (code_insee)
GROUP BY week_start, ROLLUP (departement, code_insee)
