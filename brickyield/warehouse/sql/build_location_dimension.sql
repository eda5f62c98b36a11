WITH coded AS (
    SELECT code_insee, seq, trim(ville, ' ') AS name
    FROM valid_listings ANTI JOIN dim_location USING (code_insee)
    WHERE regexp_full_match(code_insee, '([0-9]{2}|2A|2B)[0-9]{3}') AND code_insee NOT LIKE '00%'
), names AS (
    SELECT code_insee, name FROM coded
    WHERE length(name) BETWEEN 1 AND 255
    GROUP BY code_insee, name
    QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY count(*) DESC, min(seq)) = 1
)
SELECT * FROM dim_location
UNION ALL
SELECT code_insee, name, NULL, left(code_insee, if(code_insee[:2] IN ('97', '98'), 3, 2)), NULL
FROM (SELECT DISTINCT code_insee FROM coded) LEFT JOIN names USING (code_insee)
