-- Archived results, with the reason for which one fails and whether a load inserts it.
WITH checked AS (
    SELECT *,
        CASE
            WHEN id IS NULL THEN 'missing_id'
            WHEN NOT regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                THEN 'malformed_id'
            WHEN code_insee IS NULL THEN 'missing_code_insee'
            WHEN length(code_insee) > 10 THEN 'code_insee_too_long'
            WHEN price IS NULL THEN 'missing_price'
            WHEN loyer_estime IS NULL THEN 'missing_loyer_estime'
            WHEN rentabilite_brute IS NULL THEN 'missing_rentabilite_brute'
            WHEN cashflow IS NULL THEN 'missing_cashflow'
            WHEN score_investissement IS NULL THEN 'missing_score_investissement'
        END AS reason
    FROM line_records
    WHERE file = 'enriched/*.json'
)
SELECT *,
    reason IS NULL
        AND row_number() OVER (PARTITION BY reason, lower(id) ORDER BY batch_id, line_id) = 1
        AND lower(id) NOT IN (SELECT listing_id FROM fact_listings) AS is_inserted
FROM checked
