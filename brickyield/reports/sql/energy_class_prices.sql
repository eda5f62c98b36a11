WITH classified AS (
    SELECT departement, prix_m2, regexp_extract(upper(trim(dpe, ' ')), '^[A-G]$') AS letter
    FROM valid_listings LEFT JOIN dim_location USING (code_insee)
)
SELECT
    departement,
    count(*) AS nb_annonces,
    count(*) FILTER (coalesce(letter, '') = '') AS n_unclassified,
    avg(prix_m2) FILTER (letter = 'A') AS prix_m2_a,
    avg(prix_m2) FILTER (letter = 'B') AS prix_m2_b,
    avg(prix_m2) FILTER (letter = 'C') AS prix_m2_c,
    avg(prix_m2) FILTER (letter = 'D') AS prix_m2_d,
    avg(prix_m2) FILTER (letter = 'E') AS prix_m2_e,
    avg(prix_m2) FILTER (letter = 'F') AS prix_m2_f,
    avg(prix_m2) FILTER (letter = 'G') AS prix_m2_g,
    avg((letter IN ('F', 'G'))::INT) FILTER (letter <> '') AS share_f_g
FROM classified
GROUP BY departement
