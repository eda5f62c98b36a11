-- Messages whose value is a JSON object. A member of the wrong JSON type is null.
SELECT
    * EXCLUDE (doc),
    if(json_type(doc, 'id') = 'VARCHAR', doc ->> 'id', NULL) AS id,
    if(json_type(doc, 'timestamp') = 'VARCHAR', doc ->> 'timestamp', NULL) AS "timestamp",
    if(json_type(doc, 'batch_date') = 'VARCHAR', doc ->> 'batch_date', NULL) AS batch_date,
    if(json_type(doc, 'code_insee') = 'VARCHAR', doc ->> 'code_insee', NULL) AS code_insee,
    if(json_type(doc, 'ville') = 'VARCHAR', doc ->> 'ville', NULL) AS ville,
    if(json_type(doc, 'dpe') = 'VARCHAR', doc ->> 'dpe', NULL) AS dpe,
    if(json_type(doc, 'description') = 'VARCHAR', doc ->> 'description', NULL) AS description,
    if(json_type(doc, 'surface') LIKE '%INT', try_cast(doc ->> 'surface' AS INT), NULL) AS surface,
    if(json_type(doc, 'nb_pieces') LIKE '%INT', try_cast(doc ->> 'nb_pieces' AS INT), NULL)
        AS nb_pieces,
    if(json_type(doc, 'risque_sismique') LIKE '%INT',
       try_cast(doc ->> 'risque_sismique' AS INT), NULL) AS risque_sismique,
    CASE (doc -> 'risque_inondation')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS risque_inondation,
    CASE (doc -> 'risque_industriel')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS risque_industriel,
    try_cast((doc -> 'price')::VARCHAR AS DOUBLE) AS price,
    try_cast((doc -> 'taux_nominal_20ans')::VARCHAR AS DOUBLE) AS taux_nominal_20ans
FROM (SELECT *, try(decode(msg_value)::JSON) AS doc FROM topic_messages)
WHERE json_type(doc) = 'OBJECT'
