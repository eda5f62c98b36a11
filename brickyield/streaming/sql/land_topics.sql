SELECT topic, msg_partition, msg_offset, id, code_insee, ville, price
FROM message_records
WHERE topic = 'raw-listings'
UNION ALL BY NAME
SELECT
    topic, msg_partition, msg_offset, code_insee,
    risque_inondation, risque_industriel, risque_sismique
FROM message_records
WHERE topic = 'georisks'
UNION ALL BY NAME
SELECT topic, msg_partition, msg_offset, taux_nominal_20ans
FROM message_records
WHERE topic = 'rates'
QUALIFY row_number() OVER (ORDER BY msg_offset DESC, msg_partition DESC) = 1
