SELECT run_ts::DATE AS run_date, status, outcome, count(DISTINCT response_id) AS n_responses
FROM response_outcomes
GROUP BY ALL
