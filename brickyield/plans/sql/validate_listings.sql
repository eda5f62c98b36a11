SELECT
    seq, id, surface, price,
    strftime(run_ts, '%Y%m%d_%H%M%S') AS batch_id,
    run_ts::DATE AS batch_date,
    is_valid,
    CASE WHEN is_valid THEN NULL WHEN surface BETWEEN 11 AND 500 THEN 'price' ELSE 'surface' END
        AS reason
FROM (SELECT *, seq IN (SELECT seq FROM valid_listings) AS is_valid FROM listings)
