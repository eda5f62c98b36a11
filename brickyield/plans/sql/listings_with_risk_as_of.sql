WITH fed AS (
    FROM risk_feed QUALIFY seq = max(seq) OVER (PARTITION BY run_ts, code_insee)
)
SELECT
    l.seq,
    l.code_insee,
    CASE
        WHEN f.seq IS NOT NULL THEN 'feed'
        WHEN s.code_insee IS NOT NULL THEN 'reference'
        ELSE 'none'
    END AS origin,
    f.run_ts AS known_at,
    coalesce(if(origin = 'feed', f.risque_inondation, s.risque_inondation), false)
        AS risque_inondation,
    coalesce(if(origin = 'feed', f.risque_industriel, s.risque_industriel), false)
        AS risque_industriel,
    coalesce(if(origin = 'feed', f.risque_sismique, s.risque_sismique), 0) AS risque_sismique
FROM listings l
ASOF LEFT JOIN fed f ON f.code_insee = l.code_insee AND l.run_ts >= f.run_ts
LEFT JOIN ref_georisques s ON s.code_insee = l.code_insee
