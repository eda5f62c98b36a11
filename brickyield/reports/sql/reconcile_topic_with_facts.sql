WITH published AS (
    SELECT lower(id) AS listing_id, count(*) AS n,
        first(price ORDER BY msg_offset, msg_partition) AS topic_price
    FROM message_records
    WHERE topic = 'raw-listings'
        AND regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    GROUP BY ALL
)
SELECT
    listing_id, coalesce(n, 0) AS n_messages, topic_price, prix_acquisition AS stored_price,
    CASE
        WHEN f.listing_id IS NULL THEN 'not_loaded'
        WHEN n IS NULL THEN 'not_published'
        WHEN topic_price IS NOT DISTINCT FROM prix_acquisition THEN 'matched'
        ELSE 'price_differs'
    END AS outcome
FROM published FULL JOIN fact_listings f USING (listing_id)
