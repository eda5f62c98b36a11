WITH marked AS (
    SELECT *,
        (risque_inondation, risque_industriel, risque_sismique) AS hazards,
        hazards IS DISTINCT FROM lag(hazards) OVER (PARTITION BY code_insee ORDER BY run_ts, seq)
            AS is_change
    FROM risk_feed
    WHERE COLUMNS(*) IS NOT NULL
), numbered AS (
    SELECT *, count_if(is_change) OVER (PARTITION BY code_insee ORDER BY run_ts, seq) AS number
    FROM marked
)
SELECT
    code_insee, number::INT AS version_no, risque_inondation, risque_industriel, risque_sismique,
    min(run_ts) AS valid_from,
    lead(min(run_ts)) OVER (PARTITION BY code_insee ORDER BY number) AS valid_to,
    count(*) AS n_records
FROM numbered
GROUP BY code_insee, number, risque_inondation, risque_industriel, risque_sismique
