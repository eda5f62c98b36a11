WITH levels AS (
    SELECT code_insee, sum(loyer_estime) / sum(surface) AS level, 4.5::DOUBLE / 100 / 12 AS r
    FROM fact_listings JOIN dim_properties USING (property_id)
    WHERE loyer_estime > 0 AND surface > 0 AND isfinite(loyer_estime) AND isfinite(surface)
    GROUP BY code_insee
    HAVING count(*) >= 3
)
SELECT
    listing_id, seq, code_insee, price,
    surface * level AS loyer_estime,
    loyer_estime - price * r / (1 - pow(1 + r, -240)) - 150 AS cashflow
FROM advert_rows JOIN levels USING (code_insee)
WHERE cashflow > 0
QUALIFY seq = min(seq) OVER (PARTITION BY listing_id)
