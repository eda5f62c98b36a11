SELECT * FROM ref_taux
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM ref_taux) + row_number() OVER (ORDER BY date_valeur),
    date_valeur,
    arg_max_null(taux_nominal_20ans, seq),
    arg_max_null(taux_usure, seq)
FROM rate_feed ANTI JOIN ref_taux USING (date_valeur)
WHERE date_valeur IS NOT NULL
GROUP BY date_valeur
