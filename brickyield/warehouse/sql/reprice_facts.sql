WITH financed AS (
    SELECT *,
        (SELECT coalesce(arg_max_null(taux_nominal_20ans, seq), 4.5) FROM rate_feed)
            / 100 / 12 AS r,
        coalesce(prix_acquisition > 0 AND isfinite(prix_acquisition + loyer_estime), false)
            AS repriced,
        if(repriced, prix_acquisition, NULL) AS price
    FROM fact_listings
), recomputed AS (
    SELECT *,
        if(r > 0, price * r / (1 - pow(1 + r, -240)), price * (1 / 240))
            ::VARCHAR::DECIMAL(18, 2)::DOUBLE AS payment,
        (loyer_estime - payment - 150)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS surplus,
        if(surplus > 0, 8, if(rentabilite_brute > 6, 6, 4)) AS score
    FROM financed
)
SELECT
    listing_id, repriced,
    if(repriced, surplus, f.cashflow) AS cashflow,
    if(repriced, score, f.score_investissement) AS score_investissement,
    f.score_investissement AS previous_score
FROM recomputed f
