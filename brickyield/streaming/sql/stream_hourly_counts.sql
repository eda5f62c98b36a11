SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS nb_annonces, avg(price) AS prix_moyen
FROM message_records
WHERE topic = 'raw-listings' AND surface BETWEEN 11 AND 500 AND price > 0 AND price <= 5000000
GROUP BY ALL
