WITH quartiles AS (
    SELECT code_insee,
        list(prix_m2 ORDER BY prix_m2)[ceil(count(*) / 4)::INT] AS q1,
        list(prix_m2 ORDER BY prix_m2)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM valid_listings
    GROUP BY code_insee
    HAVING count(*) >= 20
)
SELECT seq, code_insee, prix_m2, q1, q3, if(prix_m2 < q1, 'low', 'high') AS side
FROM valid_listings JOIN quartiles USING (code_insee)
WHERE prix_m2 NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
