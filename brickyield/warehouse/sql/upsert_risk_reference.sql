WITH latest AS (
    SELECT
        code_insee,
        coalesce(risque_inondation, false) AS risque_inondation,
        coalesce(risque_industriel, false) AS risque_industriel,
        coalesce(risque_sismique, 0) AS risque_sismique
    FROM risk_feed
    WHERE code_insee IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY code_insee)
)
SELECT f.*,
    CASE
        WHEN s.code_insee IS NULL THEN 'inserted'
        WHEN f.risque_inondation = s.risque_inondation AND f.risque_industriel = s.risque_industriel
            AND f.risque_sismique = s.risque_sismique THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM latest f LEFT JOIN ref_georisques s ON s.code_insee = f.code_insee
UNION ALL
SELECT *, 'unchanged' FROM ref_georisques ANTI JOIN latest USING (code_insee)
