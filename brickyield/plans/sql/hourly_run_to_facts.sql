WITH rates AS (
    SELECT run_ts, arg_max(taux_nominal_20ans, page_id) AS rate FROM page_rates GROUP BY run_ts
), firsts AS (
    SELECT *,
        coalesce(rate, 4.7) / 100 / 12 AS r,
        (price * r / (1 - pow(1 + r, -240)))::VARCHAR::DECIMAL(18, 2)::DOUBLE AS mensualite
    FROM advert_rows LEFT JOIN rates USING (run_ts) ANTI JOIN fact_listings USING (listing_id)
    WHERE coalesce(rate, 4.7) <= 18 AND length(code_insee) <= 10
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY run_ts, seq) = 1
)
SELECT
    listing_id, code_insee, price AS prix_acquisition,
    (price * 0.05 / 12)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS loyer_estime,
    (loyer_estime * 12 / price * 100)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS rentabilite_brute,
    (loyer_estime - mensualite - 150)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS cashflow,
    if(cashflow > 0, 8, if(rentabilite_brute > 6, 6, 4))::DOUBLE AS score_investissement,
    run_ts AS date_creation
FROM firsts
