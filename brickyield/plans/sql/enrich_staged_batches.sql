-- All columns but spark_processed_at, which is the time of the job.
WITH rates AS (
    SELECT batch_id, arg_min_null(taux_nominal_20ans, line_id) AS rate
    FROM line_records
    WHERE file = 'rates.json'
    GROUP BY batch_id
), financed AS (
    SELECT
        batch_id, id, "timestamp", batch_date, code_insee, ville, surface, nb_pieces, price, dpe,
        description,
        coalesce(rate, 4.5) / 100 / 12 AS r,
        if(r > 0, price * r / (1 - pow(1 + r, -240)), price * (1 / 240)) AS payment
    FROM line_records LEFT JOIN rates USING (batch_id)
    WHERE file = 'listings.json' AND price > 0
), risks AS (
    SELECT batch_id, code_insee, risque_inondation, risque_industriel, risque_sismique
    FROM line_records
    WHERE file = 'georisks.json'
)
SELECT
    l.* EXCLUDE (r, payment),
    coalesce(g.risque_inondation, false) AS risque_inondation,
    coalesce(g.risque_industriel, false) AS risque_industriel,
    coalesce(g.risque_sismique, 0) AS risque_sismique,
    payment::VARCHAR::DECIMAL(18, 2)::DOUBLE AS mensualite,
    (price * 0.05 / 12)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS loyer_estime,
    (loyer_estime - mensualite - 150)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS cashflow,
    (loyer_estime * 12 / price * 100)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS rentabilite_brute,
    if(cashflow > 0, 8, if(rentabilite_brute > 6, 6, 4))::DOUBLE AS score_investissement,
    g.code_insee IS NOT NULL AS risques_complets
FROM financed l LEFT JOIN risks g ON g.batch_id = l.batch_id AND g.code_insee = l.code_insee
