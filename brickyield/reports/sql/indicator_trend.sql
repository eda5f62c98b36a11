SELECT
    date_creation,
    avg(cashflow) AS cashflow_moyen,
    avg(rentabilite_brute) AS rentabilite_moyenne,
    avg(score_investissement) AS score_moyen
FROM fact_listings
GROUP BY ALL
ORDER BY date_creation NULLS LAST
