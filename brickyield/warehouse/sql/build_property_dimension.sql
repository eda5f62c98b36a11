SELECT * FROM dim_properties
UNION ALL
SELECT listing_id, NULL, surface, nb_pieces, if(length(dpe) <= 2, dpe, NULL), NULL
FROM advert_rows
WHERE listing_id NOT IN (SELECT property_id FROM dim_properties)
QUALIFY seq = min(seq) OVER (PARTITION BY listing_id)
