-- Hazard responses with their outcome and their list of entries.
SELECT *,
    CASE
        WHEN status IS DISTINCT FROM 200 OR json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'error'
        WHEN coalesce(json_type(doc, 'data'), 'NULL') = 'NULL' THEN 'no_data'
        WHEN json_type(doc, 'data') <> 'ARRAY' THEN 'error'
        WHEN json_array_length(doc, 'data') = 0 THEN 'no_data'
        WHEN list_distinct(json_type(doc, '$.data[*]')) = ['OBJECT'] THEN 'ok'
        ELSE 'error'
    END AS outcome
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM risk_responses)
