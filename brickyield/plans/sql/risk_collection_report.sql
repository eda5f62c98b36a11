WITH communes AS (
    SELECT run_ts, code_insee, list(outcome) AS outcomes,
        CASE WHEN 'ok' IN outcomes THEN 'ok' WHEN 'no_data' IN outcomes THEN 'no_data' END AS best
    FROM response_outcomes
    GROUP BY run_ts, code_insee
)
SELECT
    run_ts,
    count(*) FILTER (best = 'ok') AS n_collected,
    count(*) FILTER (best = 'no_data') AS n_no_data,
    count(*) FILTER (best IS NULL) AS n_error,
    coalesce(string_agg(code_insee, ', ' ORDER BY code_insee) FILTER (best = 'no_data'), '')
        AS communes_without_data
FROM communes
GROUP BY run_ts
