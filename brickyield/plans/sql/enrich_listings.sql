WITH priced AS (
    SELECT *,
        (SELECT coalesce(arg_max_null(taux_nominal_20ans, seq), 4.5) FROM rate_feed) / 100 / 12 AS r
    FROM listings
    WHERE price > 0 AND isfinite(price)
), financed AS (
    SELECT *, if(r > 0, price * r / (1 - pow(1 + r, -240)), price * (1 / 240)) AS payment
    FROM priced
)
SELECT
    seq, id, l.code_insee, ville, price,
    coalesce(g.risque_inondation, false) AS risque_inondation,
    coalesce(g.risque_industriel, false) AS risque_industriel,
    coalesce(g.risque_sismique, 0) AS risque_sismique,
    g.code_insee IS NOT NULL AS risques_complets,
    payment::VARCHAR::DECIMAL(18, 2)::DOUBLE AS mensualite,
    (price * 0.05 / 12)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS loyer_estime,
    (loyer_estime - mensualite - 150)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS cashflow,
    (loyer_estime * 12 / price * 100)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS rentabilite_brute,
    if(cashflow > 0, 8, if(rentabilite_brute > 6, 6, 4))::DOUBLE AS score_investissement
FROM financed l LEFT JOIN ref_georisques g ON g.code_insee = l.code_insee
