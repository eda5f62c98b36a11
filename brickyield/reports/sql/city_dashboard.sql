SELECT
    code_insee,
    coalesce(any_value(ville), code_insee) AS ville,
    count(*) AS nb_annonces,
    avg(prix_acquisition) AS prix_moyen,
    row_number() OVER (ORDER BY count(*) DESC, code_insee NULLS LAST)::INT AS rank_no
FROM fact_listings LEFT JOIN dim_location USING (code_insee)
GROUP BY code_insee
ORDER BY rank_no
