SELECT
    seq, listing_id, run_ts, price,
    first_value(price) OVER earlier AS first_price,
    min(price) OVER earlier AS previous_low
FROM advert_rows
WINDOW earlier AS (
    PARTITION BY listing_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY price < previous_low AND 20 * price <= 19 * first_price
