WITH runs AS (
    SELECT run_ts, coalesce(arg_max(taux_nominal_20ans, page_id) <= 18, true) AS rates_consistent
    FROM (
        SELECT run_ts FROM listings
        UNION SELECT run_ts FROM risk_responses
        UNION SELECT run_ts FROM rate_pages
    ) LEFT JOIN page_rates USING (run_ts)
    GROUP BY run_ts
), inputs AS (
    SELECT run_ts, seq, lower(id) AS listing_id,
        seq IN (SELECT seq FROM advert_rows WHERE length(code_insee) <= 10) AS is_loadable
    FROM valid_listings JOIN runs USING (run_ts)
    WHERE rates_consistent
), inserted AS (
    SELECT seq FROM inputs ANTI JOIN fact_listings USING (listing_id)
    WHERE is_loadable
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY run_ts, seq) = 1
)
SELECT
    run_ts, rates_consistent,
    count(inputs.seq) AS n_input,
    count(inserted.seq) AS n_inserted,
    count(*) FILTER (NOT is_loadable) AS n_failed,
    n_input - n_inserted - n_failed AS n_ignored
FROM runs LEFT JOIN inputs USING (run_ts) LEFT JOIN inserted ON inserted.seq = inputs.seq
GROUP BY run_ts, rates_consistent
