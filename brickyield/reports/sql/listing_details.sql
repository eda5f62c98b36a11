SELECT
    listing_id, code_insee, coalesce(ville, code_insee) AS ville, departement, zone_tendu,
    type_bien, surface, nb_pieces, dpe_class,
    prix_acquisition, loyer_estime, rentabilite_brute, cashflow, score_investissement
FROM fact_listings
LEFT JOIN dim_location USING (code_insee)
LEFT JOIN dim_properties USING (property_id)
