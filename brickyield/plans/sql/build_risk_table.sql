WITH latest AS (
    SELECT *,
        doc ->> '$.data[*].libelle_risque_long' AS labels,
        regexp_extract(doc ->> '$.data[0].classement_sismique', '\S+') AS first_word
    FROM response_outcomes
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY run_ts, code_insee ORDER BY response_id DESC) = 1
)
SELECT
    run_ts, code_insee, response_id,
    list_contains(labels, 'Inondation') AS risque_inondation,
    list_contains(labels, 'Industriel') AS risque_industriel,
    if(regexp_full_match(first_word, '[+-]?\d+'), least(greatest(first_word::DOUBLE, 0), 5), 0)::INT
        AS risque_sismique
FROM latest
