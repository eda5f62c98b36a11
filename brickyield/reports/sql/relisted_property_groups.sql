WITH RECURSIVE homes AS (
    SELECT DISTINCT listing_id, code_insee, surface, description
    FROM advert_rows
    WHERE trim(description, ' ') <> ''
), links AS (
    SELECT a.listing_id AS one, b.listing_id AS other
    FROM homes a JOIN homes b USING (code_insee, surface, description)
), reachable AS (
    SELECT listing_id, listing_id AS member FROM advert_rows
    UNION
    SELECT listing_id, other FROM reachable JOIN links ON one = member
), arrivals AS (
    SELECT listing_id AS member, min(seq) AS seq FROM advert_rows GROUP BY listing_id
)
SELECT listing_id, arg_min(member, seq) AS property_id, count(*) AS n_adverts
FROM reachable JOIN arrivals USING (member)
GROUP BY listing_id
