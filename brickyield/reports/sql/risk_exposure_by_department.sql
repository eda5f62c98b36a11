WITH assessed AS (
    SELECT *,
        g.code_insee IS NOT NULL AS is_covered,
        coalesce(risque_inondation OR risque_industriel OR risque_sismique >= 3, false)
            AS is_exposed
    FROM fact_listings
    LEFT JOIN dim_location USING (code_insee)
    LEFT JOIN ref_georisques g USING (code_insee)
    WHERE prix_acquisition > 0 AND isfinite(prix_acquisition)
)
SELECT
    departement,
    count(*) AS nb_annonces,
    sum(prix_acquisition) AS total_value,
    sum(if(risque_inondation, prix_acquisition, 0)) AS flood_value,
    sum(if(risque_industriel, prix_acquisition, 0)) AS industrial_value,
    sum(if(risque_sismique >= 3, prix_acquisition, 0)) AS seismic_value,
    sum(if(is_covered, 0, prix_acquisition)) AS uncovered_value,
    avg(rentabilite_brute) FILTER (is_exposed) AS yield_exposed,
    avg(rentabilite_brute) FILTER (is_covered AND NOT is_exposed) AS yield_safe
FROM assessed
GROUP BY departement
