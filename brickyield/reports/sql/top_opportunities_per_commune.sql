SELECT
    code_insee,
    row_number() OVER (
        PARTITION BY code_insee
        ORDER BY score_investissement DESC NULLS LAST, cashflow DESC NULLS LAST, listing_id
    )::INT AS rank_no,
    coalesce(ville, code_insee) AS ville,
    listing_id, prix_acquisition, cashflow, score_investissement
FROM fact_listings LEFT JOIN dim_location USING (code_insee)
WHERE code_insee IS NOT NULL
QUALIFY rank_no <= 10
