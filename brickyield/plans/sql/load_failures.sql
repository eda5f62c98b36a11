SELECT batch_id, line_id, id, code_insee, reason
FROM load_outcomes
WHERE reason IS NOT NULL
