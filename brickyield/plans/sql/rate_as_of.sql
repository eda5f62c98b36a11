WITH rates AS (
    SELECT date_valeur, arg_max(taux_nominal_20ans, seq) AS rate
    FROM rate_feed
    WHERE date_valeur IS NOT NULL AND taux_nominal_20ans IS NOT NULL
    GROUP BY date_valeur
), financed AS (
    SELECT *, coalesce(rate, 4.5) / 100 / 12 AS r
    FROM listings ASOF LEFT JOIN rates ON run_ts::DATE >= date_valeur
    WHERE price > 0 AND isfinite(price)
)
SELECT
    seq, run_ts::DATE AS run_date, date_valeur, coalesce(rate, 4.5) AS taux_nominal_20ans,
    if(r > 0, r / (1 - pow(1 + r, -240)), 1 / 240) AS annuity_factor,
    price * annuity_factor AS mensualite
FROM financed
