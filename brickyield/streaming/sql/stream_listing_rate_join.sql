WITH rates AS (
    SELECT
        date_trunc('hour', sent_at) AS hour, msg_offset AS rate_offset, taux_nominal_20ans AS rate
    FROM message_records
    WHERE topic = 'rates' AND taux_nominal_20ans IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY msg_offset DESC, msg_partition DESC) = 1
), financed AS (
    SELECT *, coalesce(rate, 4.5) / 100 / 12 AS r
    FROM message_records LEFT JOIN rates ON hour = date_trunc('hour', sent_at)
    WHERE topic = 'raw-listings' AND price > 0
)
SELECT
    msg_partition, msg_offset, id, price, rate_offset, coalesce(rate, 4.5) AS taux_nominal_20ans,
    if(r > 0, price * r / (1 - pow(1 + r, -240)), price / 240) AS mensualite
FROM financed
