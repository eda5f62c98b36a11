WITH weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start)::INT AS version_no
    FROM (SELECT DISTINCT date_trunc('week', run_ts)::DATE AS week_start FROM advert_rows)
), states AS (
    SELECT version_no, week_start, listing_id, arg_max(price, seq) AS price
    FROM weeks JOIN advert_rows ON run_ts::DATE < week_start + 7
    GROUP BY ALL
)
SELECT
    s.version_no, s.week_start,
    count(*) AS n_rows,
    count(*) FILTER (earlier.listing_id IS NULL) AS n_added,
    count(*) FILTER (earlier.price <> s.price) AS n_repriced,
    avg(s.price) AS prix_moyen
FROM states s
LEFT JOIN states earlier
    ON earlier.listing_id = s.listing_id AND earlier.version_no = s.version_no - 1
GROUP BY ALL
