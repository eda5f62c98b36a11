SELECT * FROM fact_listings
UNION ALL
SELECT
    lower(id), code_insee, NULL, price, loyer_estime, rentabilite_brute, cashflow,
    score_investissement, strptime(batch_id, '%Y%m%d_%H%M%S'), NULL
FROM load_outcomes
WHERE is_inserted
