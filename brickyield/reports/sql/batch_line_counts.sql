SELECT
    batch_id,
    regexp_extract(file_name, '^[a-z]+') AS feed,
    count(*) AS n_lines,
    count(file) AS n_records,
    count(*) FILTER (regexp_full_match(line_text, '\s*')) AS n_blank,
    n_lines - n_records - n_blank AS n_malformed
FROM batch_lines LEFT JOIN line_records USING (batch_id, line_id)
WHERE regexp_full_match(file_name, '(listings|georisks|rates|enriched/[^/]*)\.json')
GROUP BY batch_id, feed
