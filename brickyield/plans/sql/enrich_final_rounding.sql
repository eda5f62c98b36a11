WITH rates AS (
    SELECT run_ts, arg_max_null(taux_nominal_20ans, seq) / 100 / 12 AS r FROM rate_feed GROUP BY 1
), risks AS (
    FROM risk_feed QUALIFY seq = max(seq) OVER (PARTITION BY run_ts, code_insee)
), unrounded AS (
    SELECT *,
        if(r > 0, price * r / (1 - pow(1 + r, -240)), price / 240) AS payment,
        price * 0.05 / 12 AS rent,
        rent - payment - 150 AS surplus,
        rent * 12 / price * 100 AS gross_yield
    FROM listings JOIN rates USING (run_ts)
    WHERE r IS NOT NULL AND price > 0 AND isfinite(price)
)
SELECT
    l.seq, id, l.code_insee, price, l.run_ts::DATE AS batch_date,
    coalesce(g.risque_inondation, false) AS risque_inondation,
    coalesce(g.risque_industriel, false) AS risque_industriel,
    coalesce(g.risque_sismique, 0) AS risque_sismique,
    g.seq IS NOT NULL AS risques_complets,
    printf('%.2f', payment)::DOUBLE AS mensualite,
    printf('%.2f', rent)::DOUBLE AS loyer_estime,
    printf('%.2f', surplus)::DOUBLE AS cashflow,
    printf('%.2f', gross_yield)::DOUBLE AS rentabilite_brute,
    if(surplus > 0, 8, if(gross_yield > 6, 6, 4))::DOUBLE AS score_investissement
FROM unrounded l LEFT JOIN risks g ON g.run_ts = l.run_ts AND g.code_insee = l.code_insee
