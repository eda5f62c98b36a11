WITH counted AS (
    SELECT *,
        nullif(count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key), 0) AS n_of_key,
        count(*) OVER (PARTITION BY topic) AS n_of_topic
    FROM topic_messages
)
SELECT
    topic, msg_partition,
    count(*) AS n_messages,
    count(DISTINCT msg_key) AS n_keys,
    max(n_of_key) / count(*) AS busiest_key_share,
    count(*) / max(n_of_topic) AS share_of_topic
FROM counted
GROUP BY topic, msg_partition
