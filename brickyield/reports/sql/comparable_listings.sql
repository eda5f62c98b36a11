WITH adverts AS (
    FROM advert_rows QUALIFY seq = max(seq) OVER (PARTITION BY listing_id)
), closest AS (
    SELECT a.listing_id,
        arg_min({id: b.listing_id, prix_m2: b.prix_m2}, (abs(a.surface - b.surface), -b.seq), 5)
            AS five
    FROM adverts a
    JOIN adverts b ON b.code_insee = a.code_insee AND b.nb_pieces = a.nb_pieces AND b.seq <> a.seq
    GROUP BY a.listing_id
)
SELECT
    listing_id, price,
    coalesce(len(five), 0)::INT AS n_comparables,
    five[1].id AS nearest_id,
    surface * list_avg([other.prix_m2 FOR other IN five]) AS estimated_price
FROM adverts LEFT JOIN closest USING (listing_id)
