-- Archived lines that are JSON objects. A member of the wrong JSON type is null.
SELECT
    line_id,
    batch_id,
    if(regexp_full_match(file_name, 'enriched/[^/]*\.json'), 'enriched/*.json', file_name) AS file,
    if(json_type(doc, 'id') = 'VARCHAR', doc ->> 'id', NULL) AS id,
    if(json_type(doc, 'timestamp') = 'VARCHAR', doc ->> 'timestamp', NULL) AS "timestamp",
    if(json_type(doc, 'batch_date') = 'VARCHAR', doc ->> 'batch_date', NULL) AS batch_date,
    if(json_type(doc, 'code_insee') = 'VARCHAR', doc ->> 'code_insee', NULL) AS code_insee,
    if(json_type(doc, 'ville') = 'VARCHAR', doc ->> 'ville', NULL) AS ville,
    if(json_type(doc, 'surface') LIKE '%INT', try_cast(doc ->> 'surface' AS INT), NULL) AS surface,
    if(json_type(doc, 'nb_pieces') LIKE '%INT', try_cast(doc ->> 'nb_pieces' AS INT), NULL)
        AS nb_pieces,
    try_cast((doc -> 'price')::VARCHAR AS DOUBLE) AS price,
    if(json_type(doc, 'dpe') = 'VARCHAR', doc ->> 'dpe', NULL) AS dpe,
    if(json_type(doc, 'description') = 'VARCHAR', doc ->> 'description', NULL) AS description,
    CASE (doc -> 'risque_inondation')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS risque_inondation,
    CASE (doc -> 'risque_industriel')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS risque_industriel,
    if(json_type(doc, 'risque_sismique') LIKE '%INT',
       try_cast(doc ->> 'risque_sismique' AS INT), NULL) AS risque_sismique,
    try_cast((doc -> 'mensualite')::VARCHAR AS DOUBLE) AS mensualite,
    try_cast((doc -> 'loyer_estime')::VARCHAR AS DOUBLE) AS loyer_estime,
    try_cast((doc -> 'cashflow')::VARCHAR AS DOUBLE) AS cashflow,
    try_cast((doc -> 'rentabilite_brute')::VARCHAR AS DOUBLE) AS rentabilite_brute,
    try_cast((doc -> 'score_investissement')::VARCHAR AS DOUBLE) AS score_investissement,
    CASE (doc -> 'risques_complets')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS risques_complets,
    try_cast((doc -> 'taux_nominal_20ans')::VARCHAR AS DOUBLE) AS taux_nominal_20ans
FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM batch_lines)
WHERE json_type(doc) = 'OBJECT'
