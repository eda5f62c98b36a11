SELECT
    grouping(zone_tendu, type_bien, dpe_class)::INT AS total_mask, zone_tendu, type_bien, dpe_class,
    count(*) AS nb_annonces,
    count(*) FILTER (cashflow > 0) AS n_positive,
    avg(prix_acquisition) AS prix_moyen,
    avg(rentabilite_brute) AS rentabilite_moyenne
FROM fact_listings
LEFT JOIN dim_location USING (code_insee)
LEFT JOIN dim_properties USING (property_id)
GROUP BY CUBE (zone_tendu, type_bien, dpe_class)
HAVING count(*) > 0
