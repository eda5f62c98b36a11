WITH compared AS (
    SELECT *,
        lag(price) OVER advert AS previous_price,
        first_value(price) OVER advert AS first_price
    FROM advert_rows
    WINDOW advert AS (PARTITION BY listing_id ORDER BY seq)
)
SELECT
    listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY seq)::INT AS change_no,
    seq, run_ts, previous_price, price, price / first_price AS ratio_to_first
FROM compared
WHERE price <> previous_price
