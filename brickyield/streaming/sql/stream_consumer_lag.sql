WITH numbered AS (
    SELECT topic, msg_partition, msg_offset,
        1 + (row_number() OVER (ORDER BY msg_offset, msg_partition, topic) - 1)
            // greatest(1000, (count(*) OVER () + 4) // 5) AS read_in
    FROM topic_messages
    WHERE topic IN ('raw-listings', 'georisks', 'rates')
)
SELECT
    increment_no, topic, msg_partition,
    count(*) FILTER (read_in = increment_no) AS n_read,
    max(msg_offset) FILTER (read_in <= increment_no) AS last_offset,
    count(*) FILTER (read_in > increment_no) AS n_unread
FROM numbered, (SELECT DISTINCT read_in::INT AS increment_no FROM numbered)
GROUP BY increment_no, topic, msg_partition
