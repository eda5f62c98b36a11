SELECT
    batch_id,
    count(line_id) AS n_input,
    count(*) FILTER (is_inserted) AS n_inserted,
    count(reason) AS n_failed,
    count(*) FILTER (reason IS NULL AND NOT is_inserted) AS n_ignored
FROM (SELECT DISTINCT batch_id FROM batch_lines) LEFT JOIN load_outcomes USING (batch_id)
GROUP BY batch_id
