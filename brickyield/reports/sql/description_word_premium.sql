WITH described AS (
    SELECT
        prix_m2 / avg(prix_m2) OVER (PARTITION BY code_insee) AS relative_price,
        list_distinct(regexp_split_to_array(lower(description), '[^\p{L}\p{M}]+')) AS words
    FROM valid_listings
    WHERE code_insee IS NOT NULL
)
SELECT word, count(*) AS nb_annonces, avg(relative_price) AS price_ratio
FROM (SELECT relative_price, unnest(words) AS word FROM described)
WHERE length(word) >= 4
GROUP BY word
HAVING count(*) >= 20
