SELECT
    run_ts::DATE AS run_date, field_name,
    count(*) AS n_rows, count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
    count(*) FILTER (replace(cell, ' ', '') = '') AS n_blank, max(length(cell))::INT AS max_length
FROM listings UNPIVOT INCLUDE NULLS (
    cell FOR field_name IN (id, "timestamp", batch_date, code_insee, ville, dpe, description)
)
GROUP BY ALL
UNION ALL
SELECT run_ts::DATE, field_name, count(*), count(*) - count(cell), count(DISTINCT cell), NULL, NULL
FROM listings UNPIVOT INCLUDE NULLS (cell FOR field_name IN (surface, nb_pieces, price))
GROUP BY 1, 2
