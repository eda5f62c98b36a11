-- Valid listings whose id is a UUID.
SELECT *, lower(id) AS listing_id
FROM valid_listings
WHERE regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
