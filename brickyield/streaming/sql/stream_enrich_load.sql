WITH firsts AS (
    SELECT lower(id) AS listing_id, code_insee, price, sent_at
    FROM message_records
    WHERE topic = 'raw-listings' AND surface BETWEEN 11 AND 500 AND price > 0 AND price <= 5000000
        AND regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        AND length(code_insee) <= 10
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY msg_offset, msg_partition) = 1
), rates AS (
    SELECT run_ts, arg_max(taux_nominal_20ans, seq) AS rate
    FROM rate_feed
    WHERE taux_nominal_20ans IS NOT NULL
    GROUP BY run_ts
), financed AS (
    SELECT *,
        coalesce(rate, 4.5) / 100 / 12 AS r,
        if(r > 0, price * r / (1 - pow(1 + r, -240)), price * (1 / 240))
            ::VARCHAR::DECIMAL(18, 2)::DOUBLE AS mensualite
    FROM firsts ASOF LEFT JOIN rates ON sent_at >= run_ts
    WHERE listing_id NOT IN (SELECT listing_id FROM fact_listings)
)
SELECT
    listing_id, code_insee, price AS prix_acquisition,
    (price * 0.05 / 12)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS loyer_estime,
    (loyer_estime * 12 / price * 100)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS rentabilite_brute,
    (loyer_estime - mensualite - 150)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS cashflow,
    if(cashflow > 0, 8, if(rentabilite_brute > 6, 6, 4))::DOUBLE AS score_investissement,
    date_trunc('hour', sent_at) AS date_creation
FROM financed
