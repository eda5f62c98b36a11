SELECT batch_id, 'primary' AS origin, id, code_insee, price, loyer_estime
FROM line_records
WHERE file = 'enriched/*.json'
UNION ALL
SELECT batch_id, 'fallback', id, code_insee, price, printf('%.2f', price * 0.05 / 12)::DOUBLE
FROM line_records
WHERE file = 'listings.json' AND price > 0
    AND batch_id NOT IN (SELECT batch_id FROM line_records WHERE file = 'enriched/*.json')
