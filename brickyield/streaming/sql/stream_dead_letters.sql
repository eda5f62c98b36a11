SELECT topic, msg_partition, msg_offset,
    CASE
        WHEN topic NOT IN ('raw-listings', 'georisks', 'rates') THEN 'unknown_topic'
        WHEN coalesce(octet_length(m.msg_value), 0) = 0 THEN 'no_value'
        WHEN try(decode(m.msg_value)) IS NULL THEN 'not_utf8'
        WHEN r.sent_at IS NULL THEN 'not_object'
        WHEN topic = 'raw-listings' AND (id IS NULL OR code_insee IS NULL OR price IS NULL)
            OR topic = 'georisks' AND code_insee IS NULL
            OR topic = 'rates' AND taux_nominal_20ans IS NULL THEN 'missing_field'
    END AS reason
FROM topic_messages m LEFT JOIN message_records r USING (topic, msg_partition, msg_offset)
WHERE reason IS NOT NULL
