SELECT
    listing_id,
    row_number() OVER (
        ORDER BY score_investissement DESC NULLS LAST, cashflow DESC NULLS LAST, listing_id
    )::INT AS rank_no,
    prix_acquisition, loyer_estime, cashflow, score_investissement
FROM fact_listings
QUALIFY rank_no <= 10
