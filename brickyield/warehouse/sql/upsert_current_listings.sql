SELECT
    listing_id, seq AS last_seq, code_insee, surface, price, dpe,
    min(run_ts) OVER advert AS first_seen,
    max(run_ts) OVER advert AS last_seen
FROM advert_rows
WINDOW advert AS (PARTITION BY listing_id)
QUALIFY seq = max(seq) OVER advert
