SELECT
    msg_partition, msg_offset, try(decode(msg_key)) AS msg_key,
    id, "timestamp", batch_date, code_insee, ville, surface, nb_pieces, price, dpe, description
FROM message_records
WHERE topic = 'raw-listings'
