WITH calendar AS (
    SELECT code_insee,
        unnest(generate_series(min(run_ts::DATE), max(run_ts::DATE), INTERVAL 1 DAY))::DATE
            AS date_jour
    FROM valid_listings
    WHERE code_insee IS NOT NULL
    GROUP BY code_insee
), series AS (
    SELECT c.code_insee, date_jour,
        count(*) FILTER (run_ts::DATE = date_jour) AS nb_annonces,
        count(seq) AS nb_annonces_7d,
        avg(prix_m2) AS prix_m2_7d
    FROM calendar c
    LEFT JOIN valid_listings l
        ON l.code_insee = c.code_insee AND run_ts::DATE BETWEEN date_jour - 6 AND date_jour
    GROUP BY c.code_insee, date_jour
)
SELECT s.*, s.prix_m2_7d / earlier.prix_m2_7d AS week_ratio
FROM series s
LEFT JOIN series earlier
    ON earlier.code_insee = s.code_insee AND earlier.date_jour = s.date_jour - 7
