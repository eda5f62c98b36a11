SELECT
    topic,
    count(msg_offset) AS n_messages,
    count(msg_offset) - count(msg_key) AS n_unkeyed,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    max(sent_at) AS last_sent_at
FROM (SELECT unnest(['raw-listings', 'georisks', 'rates', 'alerts']) AS topic)
LEFT JOIN topic_messages USING (topic)
GROUP BY topic
