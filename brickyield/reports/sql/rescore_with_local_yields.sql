WITH yields AS (
    SELECT code_insee, departement, rentabilite_brute AS pct
    FROM fact_listings LEFT JOIN dim_location USING (code_insee)
    WHERE isfinite(rentabilite_brute)
), communes AS (
    SELECT code_insee, list(pct ORDER BY pct)[(count(*) + 1) // 2] AS commune_pct
    FROM yields GROUP BY code_insee HAVING count(*) >= 5
), departments AS (
    SELECT departement, list(pct ORDER BY pct)[(count(*) + 1) // 2] AS department_pct
    FROM yields GROUP BY departement HAVING count(*) >= 5
)
SELECT
    seq,
    CASE
        WHEN commune_pct IS NOT NULL THEN 'commune'
        WHEN department_pct IS NOT NULL THEN 'departement'
        ELSE 'default'
    END AS basis,
    coalesce(commune_pct, department_pct, 5) AS rentabilite_brute,
    price * rentabilite_brute / 1200 AS loyer_estime,
    loyer_estime - price * 0.00375 / (1 - pow(1.00375, -240)) - 150 AS cashflow,
    if(cashflow > 0, 8, if(rentabilite_brute > 6, 6, 4))::DOUBLE AS score_investissement
FROM valid_listings
LEFT JOIN dim_location USING (code_insee)
LEFT JOIN communes USING (code_insee)
LEFT JOIN departments USING (departement)
