SELECT * EXCLUDE (line_id, file, taux_nominal_20ans)
FROM line_records
WHERE file = 'enriched/*.json'
