SELECT
    'unknown_location' AS check_name,
    count(f.code_insee) AS n_checked,
    count(f.code_insee) - count(d.code_insee) AS n_failed
FROM fact_listings f LEFT JOIN dim_location d ON d.code_insee = f.code_insee
UNION ALL
SELECT 'unknown_risk', count(f.code_insee), count(f.code_insee) - count(g.code_insee)
FROM fact_listings f LEFT JOIN ref_georisques g ON g.code_insee = f.code_insee
UNION ALL
SELECT 'unknown_property', count(f.property_id), count(f.property_id) - count(p.property_id)
FROM fact_listings f LEFT JOIN dim_properties p ON p.property_id = f.property_id
UNION ALL
SELECT 'unused_property', count(*),
    count(*) FILTER (NOT EXISTS (FROM fact_listings f WHERE f.property_id = p.property_id))
FROM dim_properties p
UNION ALL
SELECT 'missing_measure', count(*), count(*) FILTER (
    prix_acquisition IS NULL OR loyer_estime IS NULL OR rentabilite_brute IS NULL
    OR cashflow IS NULL OR score_investissement IS NULL)
FROM fact_listings
UNION ALL
SELECT 'wrong_score', count(*),
    count(*) FILTER (score_investissement <> if(cashflow > 0, 8, if(rentabilite_brute > 6, 6, 4)))
FROM fact_listings
WHERE cashflow IS NOT NULL AND rentabilite_brute IS NOT NULL AND score_investissement IS NOT NULL
UNION ALL
SELECT 'repeated_rate_day', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM ref_taux WHERE date_valeur IS NOT NULL GROUP BY date_valeur)
